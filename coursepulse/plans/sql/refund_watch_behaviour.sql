-- Minutes watched and engaged days between purchase and refund.
WITH r AS (SELECT DISTINCT purchase_id, student_id, date_purchased, date_refunded FROM student_purchases WHERE date_refunded IS NOT NULL)
SELECT r.purchase_id, r.student_id, CAST(r.date_refunded - r.date_purchased AS INTEGER) AS refund_days,
       CAST(COALESCE((SELECT SUM(l.minutes_watched) FROM student_learning l WHERE l.student_id = r.student_id
                      AND l.date_watched BETWEEN r.date_purchased AND r.date_refunded), 0) AS DECIMAL(22,2)) AS minutes_watched,
       CAST((SELECT COUNT(DISTINCT e.date_engaged) FROM student_engagement e WHERE e.student_id = r.student_id
             AND e.date_engaged BETWEEN r.date_purchased AND r.date_refunded) AS BIGINT) AS engaged_days
FROM r
