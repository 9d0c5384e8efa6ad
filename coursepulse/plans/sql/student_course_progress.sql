-- Per student and catalog course: minutes, first and last day, progress and certification.
WITH u AS (SELECT student_id, course_id, SUM(minutes_watched) AS m, MIN(date_watched) AS f, MAX(date_watched) AS l
           FROM student_learning GROUP BY student_id, course_id),
c AS (SELECT DISTINCT student_id, course_id FROM student_certificates WHERE certificate_type = 1)
SELECT u.student_id, u.course_id, CAST(u.m AS DECIMAL(22,2)) AS minutes_watched, u.f AS first_watched, u.l AS last_watched,
       CAST(u.m AS DOUBLE) / NULLIF(ci.course_duration, 0) AS progress,
       CASE WHEN c.student_id IS NULL THEN 0 ELSE 1 END AS certified
FROM u JOIN course_info ci ON u.course_id = ci.course_id
LEFT JOIN c ON c.student_id = u.student_id AND c.course_id = u.course_id
