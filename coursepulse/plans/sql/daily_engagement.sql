-- Distinct engaged student-days and their paid status.
-- A day is paid when some period holds it, free when some period is known not to or
-- there is no period, and undecided otherwise.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT DISTINCT student_id, date_purchased AS first_day,
         COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
)
SELECT d.student_id, d.date_engaged,
       CASE WHEN COUNT(p.student_id) = 0 THEN 0
            ELSE CAST(BOOL_OR(d.date_engaged >= p.first_day AND d.date_engaged <= p.last_day) AS INTEGER) END AS paid
FROM (SELECT DISTINCT student_id, date_engaged FROM student_engagement) d LEFT JOIN periods p USING (student_id)
GROUP BY d.student_id, d.date_engaged
