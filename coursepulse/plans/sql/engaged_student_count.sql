-- Distinct students with any engagement row.
SELECT CAST(COUNT(DISTINCT student_id) AS BIGINT) AS student_count FROM student_engagement
