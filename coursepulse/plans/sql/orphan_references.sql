-- Fact values with no row in their catalog table.
SELECT 'student_purchases.student_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.student_id) AS BIGINT) AS orphan_keys
FROM student_purchases f WHERE f.student_id IS NOT NULL AND f.student_id NOT IN (SELECT student_id FROM student_info WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'student_learning.student_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.student_id) AS BIGINT) AS orphan_keys
FROM student_learning f WHERE f.student_id IS NOT NULL AND f.student_id NOT IN (SELECT student_id FROM student_info WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'student_engagement.student_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.student_id) AS BIGINT) AS orphan_keys
FROM student_engagement f WHERE f.student_id IS NOT NULL AND f.student_id NOT IN (SELECT student_id FROM student_info WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'course_ratings.student_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.student_id) AS BIGINT) AS orphan_keys
FROM course_ratings f WHERE f.student_id IS NOT NULL AND f.student_id NOT IN (SELECT student_id FROM student_info WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'student_exams.student_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.student_id) AS BIGINT) AS orphan_keys
FROM student_exams f WHERE f.student_id IS NOT NULL AND f.student_id NOT IN (SELECT student_id FROM student_info WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'student_certificates.student_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.student_id) AS BIGINT) AS orphan_keys
FROM student_certificates f WHERE f.student_id IS NOT NULL AND f.student_id NOT IN (SELECT student_id FROM student_info WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'student_career_track_enrollments.student_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.student_id) AS BIGINT) AS orphan_keys
FROM student_career_track_enrollments f WHERE f.student_id IS NOT NULL AND f.student_id NOT IN (SELECT student_id FROM student_info WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'student_learning.course_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.course_id) AS BIGINT) AS orphan_keys
FROM student_learning f WHERE f.course_id IS NOT NULL AND f.course_id NOT IN (SELECT course_id FROM course_info WHERE course_id IS NOT NULL)
UNION ALL
SELECT 'course_ratings.course_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.course_id) AS BIGINT) AS orphan_keys
FROM course_ratings f WHERE f.course_id IS NOT NULL AND f.course_id NOT IN (SELECT course_id FROM course_info WHERE course_id IS NOT NULL)
UNION ALL
SELECT 'student_certificates.course_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.course_id) AS BIGINT) AS orphan_keys
FROM student_certificates f WHERE f.course_id IS NOT NULL AND f.course_id NOT IN (SELECT course_id FROM course_info WHERE course_id IS NOT NULL)
UNION ALL
SELECT 'career_track_info.course_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.course_id) AS BIGINT) AS orphan_keys
FROM career_track_info f WHERE f.course_id IS NOT NULL AND f.course_id NOT IN (SELECT course_id FROM course_info WHERE course_id IS NOT NULL)
UNION ALL
SELECT 'student_exams.exam_id' AS reference, CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT f.exam_id) AS BIGINT) AS orphan_keys
FROM student_exams f WHERE f.exam_id IS NOT NULL AND f.exam_id NOT IN (SELECT exam_id FROM exam_info WHERE exam_id IS NOT NULL)
