SELECT s.student_id, s.date_registered,
       CASE WHEN s.student_id IN (SELECT student_id FROM student_engagement WHERE student_id IS NOT NULL) THEN 1 ELSE 0 END AS engaged,
       CASE WHEN s.student_id IN (SELECT student_id FROM student_learning WHERE student_id IS NOT NULL) THEN 1 ELSE 0 END AS watched,
       CASE WHEN s.student_id IN (SELECT student_id FROM student_purchases WHERE student_id IS NOT NULL) THEN 1 ELSE 0 END AS bought,
       CASE WHEN s.student_id IN (SELECT student_id FROM student_exams WHERE student_id IS NOT NULL) THEN 1 ELSE 0 END AS examined,
       CASE WHEN s.student_id IN (SELECT student_id FROM student_certificates WHERE student_id IS NOT NULL) THEN 1 ELSE 0 END AS certified
FROM (SELECT DISTINCT student_id, date_registered FROM student_info) s
