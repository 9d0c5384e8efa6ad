-- Days from the end of the previous period to each repeat purchase.
WITH periods AS (
  SELECT purchase_id, student_id, purchase_type, date_purchased AS date_start,
         CAST(COALESCE(date_refunded,
              CASE purchase_type WHEN 0 THEN date_purchased + INTERVAL 1 MONTH
                                 WHEN 1 THEN date_purchased + INTERVAL 3 MONTH
                                 WHEN 2 THEN date_purchased + INTERVAL 12 MONTH END) AS DATE) AS date_end
  FROM (SELECT DISTINCT * FROM student_purchases) p
),
o AS (
  SELECT purchase_id, student_id, date_start,
         LAG(purchase_id) OVER (PARTITION BY student_id ORDER BY date_start, purchase_id) AS previous_purchase_id,
         LAG(date_end) OVER (PARTITION BY student_id ORDER BY date_start, purchase_id) AS prev_end
  FROM periods
)
SELECT purchase_id, student_id, previous_purchase_id, CAST(date_start - prev_end AS INTEGER) AS gap_days
FROM o WHERE previous_purchase_id IS NOT NULL
