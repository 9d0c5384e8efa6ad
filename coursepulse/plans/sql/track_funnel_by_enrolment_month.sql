-- Funnel counts per track and month of first enrolment, pairs counted once.
WITH pairs AS (SELECT DISTINCT student_id, track_id FROM student_career_track_enrollments),
bridge AS (SELECT DISTINCT track_id, course_id FROM career_track_info),
ca AS (SELECT DISTINCT a.student_id, e.course_id FROM student_exams a JOIN exam_info e ON a.exam_id = e.exam_id WHERE e.exam_category = 2),
cc AS (SELECT DISTINCT student_id, course_id FROM student_certificates WHERE certificate_type = 1),
att AS (SELECT DISTINCT ca.student_id, b.track_id FROM ca JOIN bridge b ON ca.course_id = b.course_id),
comp AS (SELECT DISTINCT ca.student_id, b.track_id FROM ca JOIN cc ON ca.student_id = cc.student_id AND ca.course_id = cc.course_id
         JOIN bridge b ON ca.course_id = b.course_id),
fin AS (SELECT DISTINCT a.student_id, e.track_id FROM student_exams a JOIN exam_info e ON a.exam_id = e.exam_id WHERE e.exam_category = 3),
tc AS (SELECT DISTINCT student_id, track_id FROM student_certificates WHERE certificate_type = 2),
flags AS (
  SELECT p.student_id, p.track_id,
         CASE WHEN att.student_id IS NULL THEN 0 ELSE 1 END AS a1,
         CASE WHEN comp.student_id IS NULL THEN 0 ELSE 1 END AS a2,
         CASE WHEN fin.student_id IS NULL THEN 0 ELSE 1 END AS a3,
         CASE WHEN tc.student_id IS NULL THEN 0 ELSE 1 END AS a4
  FROM pairs p
  LEFT JOIN att ON att.student_id = p.student_id AND att.track_id = p.track_id
  LEFT JOIN comp ON comp.student_id = p.student_id AND comp.track_id = p.track_id
  LEFT JOIN fin ON fin.student_id = p.student_id AND fin.track_id = p.track_id
  LEFT JOIN tc ON tc.student_id = p.student_id AND tc.track_id = p.track_id
),
firstm AS (SELECT student_id, track_id, CAST(date_trunc('month', MIN(date_enrolled)) AS DATE) AS month
           FROM student_career_track_enrollments GROUP BY student_id, track_id)
SELECT f.track_id, m.month, CAST(COUNT(*) AS BIGINT) AS enrolled, CAST(SUM(a1) AS BIGINT) AS attempted_course_exam,
       CAST(SUM(a2) AS BIGINT) AS completed_course_exam, CAST(SUM(a3) AS BIGINT) AS attempted_final, CAST(SUM(a4) AS BIGINT) AS certified
FROM flags f JOIN firstm m ON f.student_id = m.student_id AND f.track_id = m.track_id
GROUP BY f.track_id, m.month
