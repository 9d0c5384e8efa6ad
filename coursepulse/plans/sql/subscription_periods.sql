-- One subscription interval per distinct purchase.
WITH periods AS (
  SELECT purchase_id, student_id, purchase_type, date_purchased AS date_start,
         CAST(COALESCE(date_refunded,
              CASE purchase_type WHEN 0 THEN date_purchased + INTERVAL 1 MONTH
                                 WHEN 1 THEN date_purchased + INTERVAL 3 MONTH
                                 WHEN 2 THEN date_purchased + INTERVAL 12 MONTH END) AS DATE) AS date_end
  FROM (SELECT DISTINCT * FROM student_purchases) p
)
SELECT * FROM periods
