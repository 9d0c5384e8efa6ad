-- Students with a running subscription and new purchases per day (brute force over days).
WITH periods AS (
  SELECT purchase_id, student_id, purchase_type, date_purchased AS date_start,
         CAST(COALESCE(date_refunded,
              CASE purchase_type WHEN 0 THEN date_purchased + INTERVAL 1 MONTH
                                 WHEN 1 THEN date_purchased + INTERVAL 3 MONTH
                                 WHEN 2 THEN date_purchased + INTERVAL 12 MONTH END) AS DATE) AS date_end
  FROM (SELECT DISTINCT * FROM student_purchases) p
),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2022-01-01', DATE '2022-10-31', INTERVAL 1 DAY) g(d))
SELECT days.day,
       CAST((SELECT COUNT(DISTINCT p.student_id) FROM periods p WHERE p.date_end IS NOT NULL AND days.day BETWEEN p.date_start AND p.date_end) AS BIGINT) AS active_students,
       CAST((SELECT COUNT(DISTINCT p.purchase_id) FROM periods p WHERE p.date_start = days.day) AS BIGINT) AS new_purchases
FROM days
