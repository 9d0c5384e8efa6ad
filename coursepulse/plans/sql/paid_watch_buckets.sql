-- Minutes within each registered buyer's paid span (first start to last end, capped), bucketed.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT DISTINCT student_id, date_purchased AS first_day,
         COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
),
env AS (
  SELECT student_id, MIN(first_day) AS s_start, LEAST(MAX(last_day), DATE '2022-10-31') AS s_end
  FROM periods GROUP BY student_id
),
w AS (
  SELECT e.student_id, s.date_registered, e.s_start, COALESCE(e.s_end, DATE '2022-10-31') AS s_end
  FROM env e JOIN (SELECT DISTINCT student_id, date_registered FROM student_info) s ON e.student_id = s.student_id
),
agg AS (
  SELECT w.student_id, w.date_registered, w.s_start, w.s_end, COUNT(l.student_id) AS n,
         BOOL_OR(l.date_watched BETWEEN w.s_start AND w.s_end) AS hit,
         SUM(CASE WHEN l.date_watched BETWEEN w.s_start AND w.s_end THEN l.minutes_watched END) AS s
  FROM w LEFT JOIN student_learning l ON l.student_id = w.student_id
  GROUP BY w.student_id, w.date_registered, w.s_start, w.s_end
),
t AS (
  SELECT student_id, date_registered,
         CAST(ROUND(CASE WHEN hit THEN s ELSE 0 END, 2) AS DECIMAL(22,2)) AS total_minutes_watched,
         CAST(s_end - s_start AS INTEGER) AS num_paid_days
  FROM agg WHERE n = 0 OR hit IS NOT NULL
),
edges AS (
  SELECT low, LEAD(low) OVER (ORDER BY low) AS high
  FROM (SELECT UNNEST([0, 30, 60, 120, 240, 480, 1000, 2000, 3000, 4000, 6000]) AS low)
)
SELECT student_id, date_registered, total_minutes_watched, num_paid_days,
CASE WHEN COALESCE(total_minutes_watched, 0) = 0 THEN '[0]'
            WHEN high IS NULL THEN '6000+'
            ELSE printf('(%d, %d]', low, high) END AS buckets
FROM t
LEFT JOIN edges ON total_minutes_watched > low AND (total_minutes_watched <= high OR high IS NULL)
