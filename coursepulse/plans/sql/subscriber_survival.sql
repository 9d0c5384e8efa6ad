-- Product-limit survival of each buyer's first stay, per first plan.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT * FROM (
    SELECT p.*, COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
    FROM (SELECT DISTINCT * FROM student_purchases WHERE date_purchased <= DATE '2022-10-31') p
    LEFT JOIN plans USING (purchase_type)
  ) WHERE last_day >= date_purchased
),
final_ends AS (
  SELECT student_id, MIN(last_day) AS stay_end FROM periods e
  WHERE NOT EXISTS (SELECT 1 FROM periods o WHERE o.student_id = e.student_id
                    AND o.date_purchased <= e.last_day + 30 AND o.last_day > e.last_day)
  GROUP BY student_id
),
firsts AS (
  SELECT DISTINCT ON (student_id) student_id, purchase_type AS plan, date_purchased AS stay_start
  FROM periods ORDER BY student_id, date_purchased, purchase_id
),
stays AS (
  SELECT plan, LEAST(stay_end, DATE '2022-10-31') - stay_start AS days,
         stay_end + 30 <= DATE '2022-10-31' AS is_lost
  FROM firsts JOIN final_ends USING (student_id)
),
losses AS (
  SELECT plan, days, COUNT(*) AS lost,
         (SELECT COUNT(*) FROM stays s WHERE s.plan IS NOT DISTINCT FROM l.plan AND s.days >= l.days) AS at_risk
  FROM stays l WHERE is_lost GROUP BY plan, days
)
SELECT plan, CAST(days AS INTEGER) AS days, at_risk, lost,
       (SELECT PRODUCT(1 - e.lost / e.at_risk) FROM losses e
        WHERE e.plan IS NOT DISTINCT FROM losses.plan AND e.days <= losses.days) AS survival
FROM losses
