-- Lifetime totals per registered student.
SELECT s.student_id,
  CAST(COALESCE((SELECT SUM(minutes_watched) FROM student_learning l WHERE l.student_id = s.student_id), 0) AS DECIMAL(22,2)) AS total_minutes,
  CAST((SELECT COUNT(DISTINCT date_watched) FROM student_learning l WHERE l.student_id = s.student_id) AS BIGINT) AS watch_days,
  CAST((SELECT COUNT(DISTINCT course_id) FROM student_learning l WHERE l.student_id = s.student_id) AS BIGINT) AS courses_watched,
  CAST((SELECT COUNT(DISTINCT date_engaged) FROM student_engagement e WHERE e.student_id = s.student_id) AS BIGINT) AS engaged_days,
  CAST((SELECT COUNT(*) FROM student_exams x WHERE x.student_id = s.student_id) AS BIGINT) AS exam_attempts,
  CAST((SELECT COUNT(*) FROM student_certificates c WHERE c.student_id = s.student_id) AS BIGINT) AS certificates
FROM (SELECT DISTINCT student_id FROM student_info) s
