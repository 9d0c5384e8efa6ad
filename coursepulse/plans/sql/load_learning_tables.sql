-- Rows read, kept and set aside (a required column is NULL) per table.
SELECT 'student_info' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE student_id IS NOT NULL AND date_registered IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE student_id IS NOT NULL AND date_registered IS NOT NULL) AS BIGINT) AS rows_quarantined FROM student_info
UNION ALL
SELECT 'student_purchases' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE purchase_id IS NOT NULL AND student_id IS NOT NULL AND date_purchased IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE purchase_id IS NOT NULL AND student_id IS NOT NULL AND date_purchased IS NOT NULL) AS BIGINT) AS rows_quarantined FROM student_purchases
UNION ALL
SELECT 'student_learning' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND date_watched IS NOT NULL AND minutes_watched IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND date_watched IS NOT NULL AND minutes_watched IS NOT NULL) AS BIGINT) AS rows_quarantined FROM student_learning
UNION ALL
SELECT 'student_engagement' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE student_id IS NOT NULL AND date_engaged IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE student_id IS NOT NULL AND date_engaged IS NOT NULL) AS BIGINT) AS rows_quarantined FROM student_engagement
UNION ALL
SELECT 'course_info' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE course_id IS NOT NULL AND course_title IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE course_id IS NOT NULL AND course_title IS NOT NULL) AS BIGINT) AS rows_quarantined FROM course_info
UNION ALL
SELECT 'course_ratings' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND date_rated IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND date_rated IS NOT NULL) AS BIGINT) AS rows_quarantined FROM course_ratings
UNION ALL
SELECT 'exam_info' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE exam_id IS NOT NULL AND exam_category IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE exam_id IS NOT NULL AND exam_category IS NOT NULL) AS BIGINT) AS rows_quarantined FROM exam_info
UNION ALL
SELECT 'student_exams' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE exam_attempt_id IS NOT NULL AND student_id IS NOT NULL AND exam_id IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE exam_attempt_id IS NOT NULL AND student_id IS NOT NULL AND exam_id IS NOT NULL) AS BIGINT) AS rows_quarantined FROM student_exams
UNION ALL
SELECT 'student_certificates' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE certificate_id IS NOT NULL AND student_id IS NOT NULL AND certificate_type IS NOT NULL AND date_issued IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE certificate_id IS NOT NULL AND student_id IS NOT NULL AND certificate_type IS NOT NULL AND date_issued IS NOT NULL) AS BIGINT) AS rows_quarantined FROM student_certificates
UNION ALL
SELECT 'student_career_track_enrollments' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE student_id IS NOT NULL AND track_id IS NOT NULL AND date_enrolled IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE student_id IS NOT NULL AND track_id IS NOT NULL AND date_enrolled IS NOT NULL) AS BIGINT) AS rows_quarantined FROM student_career_track_enrollments
UNION ALL
SELECT 'career_track_info' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE track_id IS NOT NULL AND course_id IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE track_id IS NOT NULL AND course_id IS NOT NULL) AS BIGINT) AS rows_quarantined FROM career_track_info
