-- Exact repeated rows and repeated first-column keys per table.
SELECT 'student_info' AS table_name, CAST((SELECT COUNT(*) FROM student_info) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT student_id, date_registered, student_country FROM student_info)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM student_info) - (SELECT COUNT(*) FROM (SELECT DISTINCT student_id, date_registered, student_country FROM student_info)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT student_id FROM student_info WHERE student_id IS NOT NULL GROUP BY student_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'student_purchases' AS table_name, CAST((SELECT COUNT(*) FROM student_purchases) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT purchase_id, student_id, purchase_type, date_purchased, date_refunded FROM student_purchases)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM student_purchases) - (SELECT COUNT(*) FROM (SELECT DISTINCT purchase_id, student_id, purchase_type, date_purchased, date_refunded FROM student_purchases)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT purchase_id FROM student_purchases WHERE purchase_id IS NOT NULL GROUP BY purchase_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'student_learning' AS table_name, CAST((SELECT COUNT(*) FROM student_learning) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT student_id, course_id, date_watched, minutes_watched FROM student_learning)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM student_learning) - (SELECT COUNT(*) FROM (SELECT DISTINCT student_id, course_id, date_watched, minutes_watched FROM student_learning)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT student_id FROM student_learning WHERE student_id IS NOT NULL GROUP BY student_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'student_engagement' AS table_name, CAST((SELECT COUNT(*) FROM student_engagement) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT student_id, date_engaged FROM student_engagement)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM student_engagement) - (SELECT COUNT(*) FROM (SELECT DISTINCT student_id, date_engaged FROM student_engagement)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT student_id FROM student_engagement WHERE student_id IS NOT NULL GROUP BY student_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'course_info' AS table_name, CAST((SELECT COUNT(*) FROM course_info) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT course_id, course_title, course_duration FROM course_info)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM course_info) - (SELECT COUNT(*) FROM (SELECT DISTINCT course_id, course_title, course_duration FROM course_info)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT course_id FROM course_info WHERE course_id IS NOT NULL GROUP BY course_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'course_ratings' AS table_name, CAST((SELECT COUNT(*) FROM course_ratings) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT student_id, course_id, course_rating, date_rated FROM course_ratings)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM course_ratings) - (SELECT COUNT(*) FROM (SELECT DISTINCT student_id, course_id, course_rating, date_rated FROM course_ratings)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT student_id FROM course_ratings WHERE student_id IS NOT NULL GROUP BY student_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'exam_info' AS table_name, CAST((SELECT COUNT(*) FROM exam_info) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT exam_id, exam_category, course_id, track_id FROM exam_info)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM exam_info) - (SELECT COUNT(*) FROM (SELECT DISTINCT exam_id, exam_category, course_id, track_id FROM exam_info)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT exam_id FROM exam_info WHERE exam_id IS NOT NULL GROUP BY exam_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'student_exams' AS table_name, CAST((SELECT COUNT(*) FROM student_exams) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT exam_attempt_id, student_id, exam_id, exam_passed, date_exam_completed FROM student_exams)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM student_exams) - (SELECT COUNT(*) FROM (SELECT DISTINCT exam_attempt_id, student_id, exam_id, exam_passed, date_exam_completed FROM student_exams)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT exam_attempt_id FROM student_exams WHERE exam_attempt_id IS NOT NULL GROUP BY exam_attempt_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'student_certificates' AS table_name, CAST((SELECT COUNT(*) FROM student_certificates) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT certificate_id, student_id, certificate_type, course_id, track_id, date_issued FROM student_certificates)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM student_certificates) - (SELECT COUNT(*) FROM (SELECT DISTINCT certificate_id, student_id, certificate_type, course_id, track_id, date_issued FROM student_certificates)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT certificate_id FROM student_certificates WHERE certificate_id IS NOT NULL GROUP BY certificate_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'student_career_track_enrollments' AS table_name, CAST((SELECT COUNT(*) FROM student_career_track_enrollments) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT student_id, track_id, date_enrolled FROM student_career_track_enrollments)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM student_career_track_enrollments) - (SELECT COUNT(*) FROM (SELECT DISTINCT student_id, track_id, date_enrolled FROM student_career_track_enrollments)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT student_id FROM student_career_track_enrollments WHERE student_id IS NOT NULL GROUP BY student_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'career_track_info' AS table_name, CAST((SELECT COUNT(*) FROM career_track_info) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT track_id, course_id FROM career_track_info)) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM career_track_info) - (SELECT COUNT(*) FROM (SELECT DISTINCT track_id, course_id FROM career_track_info)) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT track_id FROM career_track_info WHERE track_id IS NOT NULL GROUP BY track_id HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_keys
