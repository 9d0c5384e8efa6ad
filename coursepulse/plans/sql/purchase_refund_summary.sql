-- Refund counts, rate and time to refund per plan code.
SELECT purchase_type, CAST(COUNT(*) AS BIGINT) AS purchases, CAST(COUNT(date_refunded) AS BIGINT) AS refunded,
       COUNT(date_refunded) / COUNT(*) AS refund_rate,
       CAST(COUNT(*) FILTER (WHERE date_refunded = date_purchased) AS BIGINT) AS same_day_refunds,
       AVG(date_refunded - date_purchased) AS mean_days_to_refund
FROM (SELECT DISTINCT * FROM student_purchases) GROUP BY purchase_type
