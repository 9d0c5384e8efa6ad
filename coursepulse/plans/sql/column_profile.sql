-- Rows, NULLs and distinct values of every column of every table.
SELECT 'student_info' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS distinct_count FROM student_info
UNION ALL
SELECT 'student_info' AS table_name, 'date_registered' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_registered) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_registered) AS BIGINT) AS distinct_count FROM student_info
UNION ALL
SELECT 'student_info' AS table_name, 'student_country' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_country) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_country) AS BIGINT) AS distinct_count FROM student_info
UNION ALL
SELECT 'student_purchases' AS table_name, 'purchase_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(purchase_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT purchase_id) AS BIGINT) AS distinct_count FROM student_purchases
UNION ALL
SELECT 'student_purchases' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS distinct_count FROM student_purchases
UNION ALL
SELECT 'student_purchases' AS table_name, 'purchase_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(purchase_type) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT purchase_type) AS BIGINT) AS distinct_count FROM student_purchases
UNION ALL
SELECT 'student_purchases' AS table_name, 'date_purchased' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_purchased) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_purchased) AS BIGINT) AS distinct_count FROM student_purchases
UNION ALL
SELECT 'student_purchases' AS table_name, 'date_refunded' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_refunded) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_refunded) AS BIGINT) AS distinct_count FROM student_purchases
UNION ALL
SELECT 'student_learning' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS distinct_count FROM student_learning
UNION ALL
SELECT 'student_learning' AS table_name, 'course_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_id) AS BIGINT) AS distinct_count FROM student_learning
UNION ALL
SELECT 'student_learning' AS table_name, 'date_watched' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_watched) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_watched) AS BIGINT) AS distinct_count FROM student_learning
UNION ALL
SELECT 'student_learning' AS table_name, 'minutes_watched' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(minutes_watched) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT minutes_watched) AS BIGINT) AS distinct_count FROM student_learning
UNION ALL
SELECT 'student_engagement' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS distinct_count FROM student_engagement
UNION ALL
SELECT 'student_engagement' AS table_name, 'date_engaged' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_engaged) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_engaged) AS BIGINT) AS distinct_count FROM student_engagement
UNION ALL
SELECT 'course_info' AS table_name, 'course_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_id) AS BIGINT) AS distinct_count FROM course_info
UNION ALL
SELECT 'course_info' AS table_name, 'course_title' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_title) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_title) AS BIGINT) AS distinct_count FROM course_info
UNION ALL
SELECT 'course_info' AS table_name, 'course_duration' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_duration) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_duration) AS BIGINT) AS distinct_count FROM course_info
UNION ALL
SELECT 'course_ratings' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS distinct_count FROM course_ratings
UNION ALL
SELECT 'course_ratings' AS table_name, 'course_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_id) AS BIGINT) AS distinct_count FROM course_ratings
UNION ALL
SELECT 'course_ratings' AS table_name, 'course_rating' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_rating) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_rating) AS BIGINT) AS distinct_count FROM course_ratings
UNION ALL
SELECT 'course_ratings' AS table_name, 'date_rated' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_rated) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_rated) AS BIGINT) AS distinct_count FROM course_ratings
UNION ALL
SELECT 'exam_info' AS table_name, 'exam_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(exam_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT exam_id) AS BIGINT) AS distinct_count FROM exam_info
UNION ALL
SELECT 'exam_info' AS table_name, 'exam_category' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(exam_category) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT exam_category) AS BIGINT) AS distinct_count FROM exam_info
UNION ALL
SELECT 'exam_info' AS table_name, 'course_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_id) AS BIGINT) AS distinct_count FROM exam_info
UNION ALL
SELECT 'exam_info' AS table_name, 'track_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(track_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT track_id) AS BIGINT) AS distinct_count FROM exam_info
UNION ALL
SELECT 'student_exams' AS table_name, 'exam_attempt_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(exam_attempt_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT exam_attempt_id) AS BIGINT) AS distinct_count FROM student_exams
UNION ALL
SELECT 'student_exams' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS distinct_count FROM student_exams
UNION ALL
SELECT 'student_exams' AS table_name, 'exam_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(exam_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT exam_id) AS BIGINT) AS distinct_count FROM student_exams
UNION ALL
SELECT 'student_exams' AS table_name, 'exam_passed' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(exam_passed) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT exam_passed) AS BIGINT) AS distinct_count FROM student_exams
UNION ALL
SELECT 'student_exams' AS table_name, 'date_exam_completed' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_exam_completed) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_exam_completed) AS BIGINT) AS distinct_count FROM student_exams
UNION ALL
SELECT 'student_certificates' AS table_name, 'certificate_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(certificate_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT certificate_id) AS BIGINT) AS distinct_count FROM student_certificates
UNION ALL
SELECT 'student_certificates' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS distinct_count FROM student_certificates
UNION ALL
SELECT 'student_certificates' AS table_name, 'certificate_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(certificate_type) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT certificate_type) AS BIGINT) AS distinct_count FROM student_certificates
UNION ALL
SELECT 'student_certificates' AS table_name, 'course_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_id) AS BIGINT) AS distinct_count FROM student_certificates
UNION ALL
SELECT 'student_certificates' AS table_name, 'track_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(track_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT track_id) AS BIGINT) AS distinct_count FROM student_certificates
UNION ALL
SELECT 'student_certificates' AS table_name, 'date_issued' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_issued) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_issued) AS BIGINT) AS distinct_count FROM student_certificates
UNION ALL
SELECT 'student_career_track_enrollments' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(student_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS distinct_count FROM student_career_track_enrollments
UNION ALL
SELECT 'student_career_track_enrollments' AS table_name, 'track_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(track_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT track_id) AS BIGINT) AS distinct_count FROM student_career_track_enrollments
UNION ALL
SELECT 'student_career_track_enrollments' AS table_name, 'date_enrolled' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(date_enrolled) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT date_enrolled) AS BIGINT) AS distinct_count FROM student_career_track_enrollments
UNION ALL
SELECT 'career_track_info' AS table_name, 'track_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(track_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT track_id) AS BIGINT) AS distinct_count FROM career_track_info
UNION ALL
SELECT 'career_track_info' AS table_name, 'course_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(course_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT course_id) AS BIGINT) AS distinct_count FROM career_track_info
