-- Distinct purchases and buyers per month and plan code.
SELECT CAST(date_trunc('month', date_purchased) AS DATE) AS month, purchase_type,
       CAST(COUNT(DISTINCT purchase_id) AS BIGINT) AS purchases, CAST(COUNT(DISTINCT student_id) AS BIGINT) AS buyers
FROM student_purchases GROUP BY ALL
