-- Distinct active, watching and paying learners per month.
-- A day is paid when some period holds it, free when some period is known not to or
-- there is no period, and undecided otherwise.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT DISTINCT student_id, date_purchased AS first_day,
         COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
),
a AS (
  SELECT student_id, date_watched AS day, 1 AS v FROM student_learning WHERE student_id IS NOT NULL AND date_watched IS NOT NULL
  UNION ALL
  SELECT student_id, date_engaged, 0 FROM student_engagement WHERE student_id IS NOT NULL AND date_engaged IS NOT NULL
),
d AS (SELECT student_id, day, MAX(v) AS v FROM a GROUP BY student_id, day),
dp AS (
  SELECT d.student_id, d.day, d.v,
         CASE WHEN COUNT(p.student_id) = 0 THEN 0
            ELSE CAST(BOOL_OR(d.day >= p.first_day AND d.day <= p.last_day) AS INTEGER) END AS paid
  FROM d LEFT JOIN periods p ON d.student_id = p.student_id GROUP BY d.student_id, d.day, d.v
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS active_learners,
       CAST(COUNT(DISTINCT student_id) FILTER (WHERE v = 1) AS BIGINT) AS watchers,
       CAST(COUNT(DISTINCT student_id) FILTER (WHERE paid = 1) AS BIGINT) AS paid_learners
FROM dp GROUP BY 1
