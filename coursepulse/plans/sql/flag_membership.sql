SELECT s.student_id, s.date_registered,
       CASE WHEN s.student_id IN (SELECT student_id FROM student_purchases WHERE student_id IS NOT NULL) THEN 1 ELSE 0 END AS is_buyer
FROM (SELECT DISTINCT student_id, date_registered FROM student_info) s
