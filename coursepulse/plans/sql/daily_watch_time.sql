-- Minutes per student-day (the day's total) and the day's paid status.
-- A day is paid when some period holds it, free when some period is known not to or
-- there is no period, and undecided otherwise.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT DISTINCT student_id, date_purchased AS first_day,
         COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
),
days AS (
  SELECT student_id, date_watched, CAST(SUM(minutes_watched) AS DECIMAL(22,2)) AS minutes_watched
  FROM student_learning GROUP BY student_id, date_watched
)
SELECT d.student_id, d.date_watched, d.minutes_watched,
       CASE WHEN COUNT(p.student_id) = 0 THEN 0
            ELSE CAST(BOOL_OR(d.date_watched >= p.first_day AND d.date_watched <= p.last_day) AS INTEGER) END AS paid
FROM days d LEFT JOIN periods p USING (student_id)
GROUP BY d.student_id, d.date_watched, d.minutes_watched
