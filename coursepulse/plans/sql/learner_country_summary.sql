-- Students, buyers and minutes per normalised country.
WITH s AS (SELECT DISTINCT student_id, NULLIF(UPPER(REGEXP_REPLACE(student_country, '^\s+|\s+$', '', 'g')), '') AS country FROM student_info),
b AS (SELECT DISTINCT student_id FROM student_purchases),
m AS (SELECT student_id, SUM(minutes_watched) AS m FROM student_learning GROUP BY student_id)
SELECT s.country, CAST(COUNT(*) AS BIGINT) AS students, CAST(COUNT(b.student_id) AS BIGINT) AS buyers,
       CAST(COALESCE(SUM(m.m), 0) AS DECIMAL(22,2)) AS minutes
FROM s LEFT JOIN b ON s.student_id = b.student_id LEFT JOIN m ON s.student_id = m.student_id GROUP BY s.country
