-- Every distinct student row with a flag for any engagement.
SELECT s.student_id, s.date_registered, s.student_country,
       CASE WHEN e.student_id IS NULL THEN 0 ELSE 1 END AS student_onboarded
FROM (SELECT DISTINCT * FROM student_info) s
LEFT JOIN (SELECT DISTINCT student_id FROM student_engagement WHERE student_id IS NOT NULL) e
  ON s.student_id = e.student_id
