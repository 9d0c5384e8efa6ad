-- Each certificate and whether its holder was paying on the issue day.
-- A day is paid when some period holds it, free when some period is known not to or
-- there is no period, and undecided otherwise.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT DISTINCT student_id, date_purchased AS first_day,
         COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
)
SELECT c.certificate_id, c.student_id, c.certificate_type, CAST(c.date_issued AS DATE) AS date_issued,
       CASE WHEN COUNT(p.student_id) = 0 THEN 0
            ELSE CAST(BOOL_OR(CAST(c.date_issued AS DATE) >= p.first_day AND CAST(c.date_issued AS DATE) <= p.last_day) AS INTEGER) END AS paid
FROM student_certificates c LEFT JOIN periods p USING (student_id)
GROUP BY ALL
