-- Track courses watched and certified per enrolled pair.
WITH pairs AS (SELECT DISTINCT student_id, track_id FROM student_career_track_enrollments),
bridge AS (SELECT DISTINCT track_id, course_id FROM career_track_info),
w AS (SELECT DISTINCT student_id, course_id FROM student_learning),
c AS (SELECT DISTINCT student_id, course_id FROM student_certificates WHERE certificate_type = 1)
SELECT p.student_id, p.track_id,
       CAST(COUNT(b.course_id) AS BIGINT) AS track_courses,
       CAST(COUNT(w.course_id) AS BIGINT) AS watched_courses,
       CAST(COUNT(c.course_id) AS BIGINT) AS certified_courses,
       COUNT(w.course_id) / NULLIF(COUNT(b.course_id), 0) AS watched_share
FROM pairs p LEFT JOIN bridge b ON p.track_id = b.track_id
LEFT JOIN w ON w.student_id = p.student_id AND w.course_id = b.course_id
LEFT JOIN c ON c.student_id = p.student_id AND c.course_id = b.course_id
GROUP BY p.student_id, p.track_id
