-- Runs of consecutive engaged days per student.
WITH d AS (SELECT DISTINCT student_id, date_engaged FROM student_engagement WHERE student_id IS NOT NULL),
g AS (SELECT *, date_engaged - CAST(ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY date_engaged) AS INTEGER) AS grp FROM d)
SELECT student_id, MIN(date_engaged) AS streak_start, MAX(date_engaged) AS streak_end,
       CAST(MAX(date_engaged) - MIN(date_engaged) + 1 AS INTEGER) AS streak_days
FROM g GROUP BY student_id, grp
