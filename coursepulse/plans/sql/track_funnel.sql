-- The funnel stage counts as labelled rows.
WITH pairs AS (SELECT DISTINCT student_id, track_id FROM student_career_track_enrollments),
bridge AS (SELECT DISTINCT track_id, course_id FROM career_track_info),
course_attempts AS (
  SELECT DISTINCT a.student_id, e.course_id
  FROM student_exams a JOIN exam_info e ON a.exam_id = e.exam_id WHERE e.exam_category = 2
),
course_certs AS (
  SELECT DISTINCT student_id, course_id FROM student_certificates WHERE certificate_type = 1
),
course_flags AS (
  SELECT ca.student_id, b.track_id, 1 AS attempted,
         MAX(CASE WHEN cc.student_id IS NULL THEN 0 ELSE 1 END) AS completed
  FROM course_attempts ca
  JOIN bridge b ON ca.course_id = b.course_id
  LEFT JOIN course_certs cc ON cc.student_id = ca.student_id AND cc.course_id = ca.course_id
  GROUP BY ca.student_id, b.track_id
),
finals AS (
  SELECT DISTINCT a.student_id, e.track_id
  FROM student_exams a JOIN exam_info e ON a.exam_id = e.exam_id WHERE e.exam_category = 3
),
track_certs AS (
  SELECT DISTINCT student_id, track_id, CAST(date_issued AS DATE) AS date_issued
  FROM student_certificates WHERE certificate_type = 2
),
progress AS (
  SELECT p.student_id, p.track_id AS enrolled_in_track_id,
         CAST(COALESCE(cf.attempted, 0) AS INTEGER) AS attempted_course_exam,
         CAST(COALESCE(cf.completed, 0) AS INTEGER) AS certificate_course_id,
         CASE WHEN f.student_id IS NOT NULL THEN p.track_id END AS attempted_track_id,
         CASE WHEN tc.student_id IS NOT NULL THEN p.track_id END AS certificate_track_id,
         tc.date_issued
  FROM pairs p
  LEFT JOIN course_flags cf ON cf.student_id = p.student_id AND cf.track_id = p.track_id
  LEFT JOIN finals f ON f.student_id = p.student_id AND f.track_id = p.track_id
  LEFT JOIN track_certs tc ON tc.student_id = p.student_id AND tc.track_id = p.track_id
),
wide AS (
  SELECT enrolled_in_track_id AS track_id,
         CAST(COUNT(*) AS BIGINT) AS enrolled_in_track_id,
         CAST(SUM(attempted_course_exam) AS BIGINT) AS attempted_course_exam,
         CAST(SUM(certificate_course_id) AS BIGINT) AS certificate_course_id,
         CAST(COUNT(attempted_track_id) AS BIGINT) AS attempted_track_id,
         CAST(COUNT(certificate_track_id) AS BIGINT) AS certificate_track_id
  FROM progress GROUP BY enrolled_in_track_id
)
SELECT 'Enrolled in a track' AS action, track_id AS track, enrolled_in_track_id AS count FROM wide
UNION ALL SELECT 'Attempted a course exam', track_id, attempted_course_exam FROM wide
UNION ALL SELECT 'Completed a course exam', track_id, certificate_course_id FROM wide
UNION ALL SELECT 'Attempted a final exam', track_id, attempted_track_id FROM wide
UNION ALL SELECT 'Earned a career track certificate', track_id, certificate_track_id FROM wide
