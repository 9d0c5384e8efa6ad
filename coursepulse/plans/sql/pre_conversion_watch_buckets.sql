-- Minutes from registration to first purchase (or the cutoff) per student, bucketed.
WITH s AS (SELECT DISTINCT student_id, date_registered FROM student_info),
fp AS (SELECT student_id, MIN(date_purchased) AS first_p FROM student_purchases GROUP BY student_id),
w AS (
  SELECT s.student_id, s.date_registered, COALESCE(fp.first_p, DATE '2022-10-31') AS w_end,
         CASE WHEN fp.first_p IS NULL THEN 0 ELSE 1 END AS f2p
  FROM s LEFT JOIN fp ON s.student_id = fp.student_id
),
agg AS (
  SELECT w.student_id, w.date_registered, w.f2p, COUNT(l.student_id) AS n,
         BOOL_OR(l.date_watched BETWEEN w.date_registered AND w.w_end) AS hit,
         SUM(CASE WHEN l.date_watched BETWEEN w.date_registered AND w.w_end THEN l.minutes_watched END) AS s
  FROM w LEFT JOIN student_learning l ON l.student_id = w.student_id
  GROUP BY w.student_id, w.date_registered, w.f2p
),
t AS (
  SELECT student_id, date_registered, f2p,
         CAST(ROUND(CASE WHEN hit THEN s ELSE 0 END, 2) AS DECIMAL(22,2)) AS total_minutes_watched
  FROM agg WHERE n = 0 OR hit IS NOT NULL
),
edges AS (
  SELECT low, LEAD(low) OVER (ORDER BY low) AS high
  FROM (SELECT UNNEST([0, 5, 10, 15, 20, 25, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 240, 480, 1000, 2000, 3000, 4000, 6000]) AS low)
)
SELECT student_id, date_registered, f2p, total_minutes_watched,
CASE WHEN COALESCE(total_minutes_watched, 0) = 0 THEN '[0]'
            WHEN high IS NULL THEN '6000+'
            ELSE printf('(%d, %d]', low, high) END AS buckets
FROM t
LEFT JOIN edges ON total_minutes_watched > low AND (total_minutes_watched <= high OR high IS NULL)
