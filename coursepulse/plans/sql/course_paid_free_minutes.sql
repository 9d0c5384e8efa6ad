-- Per catalog course: minutes on paid, free and undecided student-days.
-- A day is paid when some period holds it, free when some period is known not to or
-- there is no period, and undecided otherwise.
WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT DISTINCT student_id, date_purchased AS first_day,
         COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
),
days AS (SELECT DISTINCT student_id, date_watched FROM student_learning WHERE date_watched IS NOT NULL),
dp AS (
  SELECT d.student_id, d.date_watched,
         CASE WHEN COUNT(p.student_id) = 0 THEN 0
            ELSE CAST(BOOL_OR(d.date_watched >= p.first_day AND d.date_watched <= p.last_day) AS INTEGER) END AS paid
  FROM days d LEFT JOIN periods p ON d.student_id = p.student_id GROUP BY d.student_id, d.date_watched
),
t AS (
  SELECT l.course_id,
         CAST(COALESCE(SUM(l.minutes_watched) FILTER (WHERE dp.paid = 1), 0) AS DECIMAL(22,2)) AS paid_minutes,
         CAST(COALESCE(SUM(l.minutes_watched) FILTER (WHERE dp.paid = 0), 0) AS DECIMAL(22,2)) AS free_minutes,
         CAST(COALESCE(SUM(l.minutes_watched) FILTER (WHERE dp.paid IS NULL), 0) AS DECIMAL(22,2)) AS unknown_minutes
  FROM student_learning l JOIN dp ON l.student_id = dp.student_id AND l.date_watched = dp.date_watched
  WHERE l.course_id IN (SELECT course_id FROM course_info)
  GROUP BY l.course_id
)
SELECT *, CAST(paid_minutes AS DOUBLE) / NULLIF(CAST(paid_minutes + free_minutes AS DOUBLE), 0) AS paid_share FROM t
