-- Each distinct viewing record once.
SELECT DISTINCT student_id, course_id, date_watched, minutes_watched FROM student_learning
