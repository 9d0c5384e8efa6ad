-- Per catalog course: viewers, exam takers, passers and certified students.
SELECT c.course_id,
  CAST((SELECT COUNT(DISTINCT l.student_id) FROM student_learning l WHERE l.course_id = c.course_id) AS BIGINT) AS viewers,
  CAST((SELECT COUNT(DISTINCT a.student_id) FROM student_exams a JOIN exam_info e ON a.exam_id = e.exam_id
        WHERE e.exam_category = 2 AND e.course_id = c.course_id) AS BIGINT) AS exam_takers,
  CAST((SELECT COUNT(DISTINCT a.student_id) FROM student_exams a JOIN exam_info e ON a.exam_id = e.exam_id
        WHERE e.exam_category = 2 AND e.course_id = c.course_id AND a.exam_passed = 1) AS BIGINT) AS exam_passers,
  CAST((SELECT COUNT(DISTINCT s.student_id) FROM student_certificates s
        WHERE s.certificate_type = 1 AND s.course_id = c.course_id) AS BIGINT) AS certified
FROM (SELECT DISTINCT course_id FROM course_info) c
