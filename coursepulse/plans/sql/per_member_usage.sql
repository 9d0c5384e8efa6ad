SELECT course_id,
       SUM(minutes_watched) AS minutes_watched,
       COUNT(DISTINCT student_id) AS viewers,
       CAST(SUM(minutes_watched) AS DOUBLE) / NULLIF(COUNT(DISTINCT student_id), 0) AS minutes_per_viewer
FROM student_learning
GROUP BY course_id
