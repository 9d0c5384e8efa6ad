-- Each student's overlapping or adjacent periods merged into continuous spans.
WITH periods AS (
  SELECT purchase_id, student_id, purchase_type, date_purchased AS date_start,
         CAST(COALESCE(date_refunded,
              CASE purchase_type WHEN 0 THEN date_purchased + INTERVAL 1 MONTH
                                 WHEN 1 THEN date_purchased + INTERVAL 3 MONTH
                                 WHEN 2 THEN date_purchased + INTERVAL 12 MONTH END) AS DATE) AS date_end
  FROM (SELECT DISTINCT * FROM student_purchases) p
),
usable AS (SELECT * FROM periods WHERE date_end IS NOT NULL AND date_end >= date_start),
marked AS (
  SELECT *, CASE WHEN MAX(date_end) OVER (PARTITION BY student_id ORDER BY date_start, date_end
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= date_start THEN 0 ELSE 1 END AS new_span
  FROM usable
),
numbered AS (
  SELECT *, SUM(new_span) OVER (PARTITION BY student_id ORDER BY date_start, date_end
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no
  FROM marked
)
SELECT student_id, MIN(date_start) AS span_start, MAX(date_end) AS span_end,
       CAST(COUNT(DISTINCT purchase_id) AS BIGINT) AS purchases,
       CAST(MAX(date_end) - MIN(date_start) + 1 AS INTEGER) AS span_days
FROM numbered GROUP BY student_id, span_no
