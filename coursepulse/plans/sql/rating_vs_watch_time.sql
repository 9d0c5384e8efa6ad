-- Mean minutes raters watched the rated course, per star value.
WITH rated AS (SELECT DISTINCT student_id, course_id, course_rating FROM course_ratings WHERE course_rating IS NOT NULL),
w AS (SELECT student_id, course_id, SUM(minutes_watched) AS m FROM student_learning GROUP BY student_id, course_id)
SELECT r.course_rating, CAST(COUNT(*) AS BIGINT) AS pairs, AVG(CAST(COALESCE(w.m, 0) AS DOUBLE)) AS mean_minutes,
       CAST(COUNT(*) FILTER (WHERE w.student_id IS NULL) AS BIGINT) AS never_watched
FROM rated r LEFT JOIN w ON r.student_id = w.student_id AND r.course_id = w.course_id GROUP BY r.course_rating
