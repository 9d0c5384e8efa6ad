WITH cells AS (
    SELECT student_id, course_id, COALESCE(CAST(SUM(minutes_watched) AS DOUBLE), 0) AS v
    FROM student_learning
    WHERE student_id IS NOT NULL
    GROUP BY student_id, course_id
),
norms AS (
    SELECT course_id, SQRT(SUM(v * v)) AS norm FROM cells GROUP BY course_id
),
dots AS (
    SELECT a.course_id AS course_id, b.course_id AS similar_course_id, SUM(a.v * b.v) AS dot
    FROM cells a JOIN cells b ON a.student_id = b.student_id AND a.course_id <> b.course_id
    GROUP BY a.course_id, b.course_id
),
sims AS (
    SELECT d.course_id, d.similar_course_id, d.dot / (na.norm * nb.norm) AS similarity
    FROM dots d
    JOIN norms na ON na.course_id = d.course_id
    JOIN norms nb ON nb.course_id = d.similar_course_id
    WHERE d.dot / (na.norm * nb.norm) > 0
),
ranked AS (
    SELECT course_id, similar_course_id, similarity,
           ROW_NUMBER() OVER (PARTITION BY course_id ORDER BY similarity DESC, similar_course_id) AS rank
    FROM sims
)
SELECT course_id, CAST(rank AS INTEGER) AS rank, similar_course_id, similarity
FROM ranked
WHERE rank <= 5
