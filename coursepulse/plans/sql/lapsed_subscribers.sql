-- Buyers whose last period ended before the cutoff and their later engaged days.
WITH periods AS (
  SELECT purchase_id, student_id, purchase_type, date_purchased AS date_start,
         CAST(COALESCE(date_refunded,
              CASE purchase_type WHEN 0 THEN date_purchased + INTERVAL 1 MONTH
                                 WHEN 1 THEN date_purchased + INTERVAL 3 MONTH
                                 WHEN 2 THEN date_purchased + INTERVAL 12 MONTH END) AS DATE) AS date_end
  FROM (SELECT DISTINCT * FROM student_purchases) p
),
last AS (SELECT student_id, MAX(date_end) AS last_end FROM periods WHERE date_end IS NOT NULL GROUP BY student_id)
SELECT l.student_id, l.last_end, CAST(l.last_end < DATE '2022-10-31' AS INTEGER) AS lapsed,
       CAST(CASE WHEN l.last_end < DATE '2022-10-31' THEN DATE '2022-10-31' - l.last_end ELSE 0 END AS INTEGER) AS days_since_end,
       CAST((SELECT COUNT(DISTINCT e.date_engaged) FROM student_engagement e
             WHERE e.student_id = l.student_id AND e.date_engaged > l.last_end AND e.date_engaged <= DATE '2022-10-31') AS BIGINT) AS engaged_days_after
FROM last l
