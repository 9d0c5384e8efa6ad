-- Attempts, examinees, passes and pass rate per known exam.
SELECT a.exam_id, e.exam_category, CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(DISTINCT a.student_id) AS BIGINT) AS examinees,
       CAST(COUNT(*) FILTER (WHERE a.exam_passed = 1) AS BIGINT) AS passed,
       COUNT(*) FILTER (WHERE a.exam_passed = 1) / NULLIF(COUNT(a.exam_passed), 0) AS pass_rate
FROM student_exams a JOIN exam_info e ON a.exam_id = e.exam_id GROUP BY a.exam_id, e.exam_category
