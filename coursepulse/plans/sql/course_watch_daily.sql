-- Minutes, viewers and records per course and day.
SELECT course_id, date_watched, CAST(SUM(minutes_watched) AS DECIMAL(22,2)) AS minutes_watched,
       CAST(COUNT(DISTINCT student_id) AS BIGINT) AS viewers, CAST(COUNT(*) AS BIGINT) AS records
FROM student_learning WHERE date_watched IS NOT NULL GROUP BY course_id, date_watched
