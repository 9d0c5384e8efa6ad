-- Activity rows after the cutoff, before registration, or undated.
SELECT 'student_learning' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE a.date_watched > DATE '2022-10-31') AS BIGINT) AS after_cutoff_rows,
       CAST(COUNT(*) FILTER (WHERE a.date_watched < s.date_registered) AS BIGINT) AS before_registration_rows,
       CAST(COUNT(*) FILTER (WHERE a.date_watched IS NULL) AS BIGINT) AS null_date_rows
FROM student_learning a LEFT JOIN (SELECT DISTINCT student_id, date_registered FROM student_info) s ON a.student_id = s.student_id
UNION ALL
SELECT 'student_engagement' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE a.date_engaged > DATE '2022-10-31') AS BIGINT) AS after_cutoff_rows,
       CAST(COUNT(*) FILTER (WHERE a.date_engaged < s.date_registered) AS BIGINT) AS before_registration_rows,
       CAST(COUNT(*) FILTER (WHERE a.date_engaged IS NULL) AS BIGINT) AS null_date_rows
FROM student_engagement a LEFT JOIN (SELECT DISTINCT student_id, date_registered FROM student_info) s ON a.student_id = s.student_id
