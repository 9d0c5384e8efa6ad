-- First viewing day and course per registered student.
WITH f AS (SELECT student_id, MIN(date_watched) AS first_date FROM student_learning WHERE date_watched IS NOT NULL GROUP BY student_id),
fc AS (SELECT f.student_id, f.first_date, MIN(l.course_id) AS first_course_id FROM f JOIN student_learning l
       ON l.student_id = f.student_id AND l.date_watched = f.first_date GROUP BY f.student_id, f.first_date)
SELECT s.student_id, fc.first_date, fc.first_course_id, CAST(fc.first_date - s.date_registered AS INTEGER) AS days_to_first_watch
FROM (SELECT DISTINCT student_id, date_registered FROM student_info) s JOIN fc ON s.student_id = fc.student_id
