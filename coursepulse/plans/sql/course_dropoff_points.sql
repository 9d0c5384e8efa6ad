-- Students of each course by the tenth of it they had watched by their last dated viewing.
WITH shares AS (
  SELECT course_id, student_id,
         CASE WHEN course_duration > 0 AND NOT isnan(course_duration)
              THEN ROUND(CAST(SUM(minutes_watched) AS DOUBLE) / course_duration, 6) END AS share
  FROM student_learning JOIN course_info USING (course_id)
  WHERE date_watched IS NOT NULL GROUP BY course_id, student_id, course_duration
),
edges(tenth, above, upto) AS (
  SELECT n, CASE n WHEN 0 THEN '-infinity'::DOUBLE ELSE (n - 1) / 10.0 END,
         CASE n WHEN 11 THEN 'infinity'::DOUBLE ELSE n / 10.0 END
  FROM range(12) t(n)
)
SELECT course_id, CAST(tenth AS INTEGER) AS tenth, COUNT(*) AS students,
       COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY course_id) AS DOUBLE) AS student_share
FROM shares LEFT JOIN edges ON share > above AND share <= upto
GROUP BY course_id, tenth
