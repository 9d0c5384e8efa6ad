-- One row per student with a trimmed, upper-cased country code.
SELECT DISTINCT student_id, date_registered,
       NULLIF(UPPER(REGEXP_REPLACE(student_country, '^\s+|\s+$', '', 'g')), '') AS student_country
FROM student_info
