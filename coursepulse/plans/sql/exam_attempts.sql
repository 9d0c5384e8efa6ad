-- Attempts at known exams with the exam's category.
SELECT a.exam_attempt_id, a.student_id, a.exam_id, e.exam_category, a.exam_passed, a.date_exam_completed
FROM student_exams a JOIN exam_info e ON a.exam_id = e.exam_id
