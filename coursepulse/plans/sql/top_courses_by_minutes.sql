-- The ten most-watched catalog courses of each month by minutes.
WITH m AS (
  SELECT CAST(date_trunc('month', l.date_watched) AS DATE) AS month, l.course_id, SUM(l.minutes_watched) AS minutes
  FROM student_learning l WHERE l.date_watched IS NOT NULL AND l.course_id IN (SELECT course_id FROM course_info)
  GROUP BY 1, 2 HAVING SUM(l.minutes_watched) IS NOT NULL
), r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY minutes DESC, course_id) AS rank FROM m)
SELECT r.month, CAST(r.rank AS INTEGER) AS rank, r.course_id, c.course_title, CAST(r.minutes AS DECIMAL(22,2)) AS minutes
FROM r JOIN course_info c ON r.course_id = c.course_id WHERE r.rank <= 10
