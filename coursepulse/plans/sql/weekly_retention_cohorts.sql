-- Share of each weekly registration cohort engaged N weeks after registering.
WITH s AS (SELECT DISTINCT student_id, date_registered, CAST(date_trunc('week', date_registered) AS DATE) AS cohort_week FROM student_info),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM s GROUP BY cohort_week),
grid AS (SELECT cohort_week, cohort_size, CAST(o AS INTEGER) AS week_offset FROM sizes, range(0, 13) r(o)),
act AS (
  SELECT s.cohort_week, CAST(FLOOR((e.date_engaged - s.date_registered) / 7) AS INTEGER) AS week_offset,
         COUNT(DISTINCT s.student_id) AS active_students
  FROM s JOIN student_engagement e ON e.student_id = s.student_id
  WHERE e.date_engaged <= DATE '2022-10-31' AND e.date_engaged >= s.date_registered
    AND e.date_engaged - s.date_registered < 91
  GROUP BY 1, 2
)
SELECT g.cohort_week, g.week_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(a.active_students, 0) AS BIGINT) AS active_students,
       COALESCE(a.active_students, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset
