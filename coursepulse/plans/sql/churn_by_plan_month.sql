-- Share of each month's ending periods not followed by another purchase within 30 days, per plan.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT p.*, COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM (SELECT DISTINCT * FROM student_purchases) p LEFT JOIN plans USING (purchase_type)
),
ends AS (
  SELECT purchase_type, CAST(date_trunc('month', last_day) AS DATE) AS month,
         EXISTS (SELECT 1 FROM student_purchases n
                 WHERE n.student_id = periods.student_id AND n.date_purchased > periods.date_purchased
                   AND n.date_purchased <= periods.last_day + 30) AS renewed
  FROM periods WHERE last_day <= DATE '2022-09-30'
)
SELECT month, purchase_type, COUNT(*) AS ended, COUNT(*) FILTER (WHERE NOT renewed) AS not_renewed,
       CAST(COUNT(*) FILTER (WHERE NOT renewed) AS DOUBLE) / COUNT(*) AS churn_rate
FROM ends GROUP BY month, purchase_type
