WITH periods AS (
    SELECT DISTINCT ON (purchase_id) purchase_id, student_id, date_purchased AS date_start,
           COALESCE(date_refunded,
                    CAST(date_purchased + CASE purchase_type WHEN 0 THEN INTERVAL 1 MONTH
                                                             WHEN 1 THEN INTERVAL 3 MONTH
                                                             WHEN 2 THEN INTERVAL 12 MONTH END AS DATE)) AS date_end
    FROM student_purchases
)
SELECT student_id, MIN(date_start) AS span_start,
       LEAST(COALESCE(MAX(date_end), DATE '2022-10-31'), DATE '2022-10-31') AS span_end,
       DATE_DIFF('day', MIN(date_start), LEAST(COALESCE(MAX(date_end), DATE '2022-10-31'), DATE '2022-10-31')) AS span_days
FROM periods
GROUP BY student_id
