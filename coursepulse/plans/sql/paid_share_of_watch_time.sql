-- Monthly minutes on paid, free and undecided student-days.
-- A day is paid when some period holds it, free when some period is known not to or
-- there is no period, and undecided otherwise.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT DISTINCT student_id, date_purchased AS first_day,
         COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
),
days AS (SELECT student_id, date_watched, SUM(minutes_watched) AS m FROM student_learning
         WHERE date_watched IS NOT NULL GROUP BY student_id, date_watched),
dp AS (
  SELECT d.student_id, d.date_watched, d.m,
         CASE WHEN COUNT(p.student_id) = 0 THEN 0
            ELSE CAST(BOOL_OR(d.date_watched >= p.first_day AND d.date_watched <= p.last_day) AS INTEGER) END AS paid
  FROM days d LEFT JOIN periods p ON d.student_id = p.student_id
  GROUP BY d.student_id, d.date_watched, d.m
)
SELECT CAST(date_trunc('month', date_watched) AS DATE) AS month,
       CAST(COALESCE(SUM(m) FILTER (WHERE paid = 1), 0) AS DECIMAL(22,2)) AS paid_minutes,
       CAST(COALESCE(SUM(m) FILTER (WHERE paid = 0), 0) AS DECIMAL(22,2)) AS free_minutes,
       CAST(COALESCE(SUM(m) FILTER (WHERE paid IS NULL), 0) AS DECIMAL(22,2)) AS unknown_minutes,
       CAST(COALESCE(SUM(m), 0) AS DECIMAL(22,2)) AS total_minutes
FROM dp GROUP BY 1
