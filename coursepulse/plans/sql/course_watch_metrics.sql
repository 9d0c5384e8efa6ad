-- Per watched catalog course: total minutes, minutes per viewer and share of length.
-- Exact half-up rounding of S / n uses integer hundredths (S >= 0).
WITH u AS (
  SELECT course_id, SUM(minutes_watched) AS s, COUNT(DISTINCT student_id) AS n
  FROM student_learning GROUP BY course_id
)
SELECT c.course_id, c.course_title,
       CAST(ROUND(u.s, 2) AS DECIMAL(22,2)) AS minutes_watched,
       CAST((2 * CAST(u.s * 100 AS HUGEINT) + u.n) // (2 * u.n) AS DOUBLE) / 100.0 AS minutes_per_student,
       ROUND(CAST(u.s AS DOUBLE) / u.n / NULLIF(c.course_duration, 0), 2) AS completion_rate
FROM u JOIN course_info c ON u.course_id = c.course_id
