WITH watched AS (
    SELECT DISTINCT student_id, course_id FROM student_learning WHERE student_id IS NOT NULL
),
viewers AS (
    SELECT course_id, COUNT(*) AS n FROM watched GROUP BY course_id
),
total AS (
    SELECT COUNT(DISTINCT student_id) AS n FROM watched
),
pairs AS (
    SELECT a.course_id AS course_a, b.course_id AS course_b, COUNT(*) AS both_students
    FROM watched a JOIN watched b ON a.student_id = b.student_id AND a.course_id < b.course_id
    GROUP BY a.course_id, b.course_id
    HAVING COUNT(*) >= 20
)
SELECT p.course_a, p.course_b, p.both_students,
       CAST(p.both_students AS DOUBLE) * t.n / (CAST(va.n AS DOUBLE) * vb.n) AS lift
FROM pairs p
JOIN viewers va ON va.course_id = p.course_a
JOIN viewers vb ON vb.course_id = p.course_b
CROSS JOIN total t
