-- Attempts needed to first pass each exam, per student.
WITH o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id, exam_id ORDER BY date_exam_completed NULLS LAST, exam_attempt_id) AS n
  FROM student_exams
), firsts AS (
  SELECT student_id, exam_id, MIN(n) FILTER (WHERE exam_passed = 1) AS k, COUNT(*) AS total_attempts
  FROM o GROUP BY student_id, exam_id
)
SELECT f.student_id, f.exam_id, CAST(f.k AS INTEGER) AS attempts_to_pass, o.date_exam_completed AS first_pass_date,
       CAST(f.total_attempts AS BIGINT) AS total_attempts
FROM firsts f JOIN o ON o.student_id = f.student_id AND o.exam_id = f.exam_id AND o.n = f.k
