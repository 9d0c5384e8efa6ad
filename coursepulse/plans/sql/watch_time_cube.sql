WITH plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
periods AS (
  SELECT DISTINCT student_id, date_purchased AS first_day,
         COALESCE(date_refunded, CAST(date_purchased + to_months(months) AS DATE)) AS last_day
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
),
days AS (SELECT DISTINCT student_id, date_watched FROM student_learning),
paid_days AS (
  SELECT d.student_id, d.date_watched,
         CASE WHEN COUNT(p.student_id) = 0 THEN 0
              ELSE CAST(BOOL_OR(d.date_watched >= p.first_day AND d.date_watched <= p.last_day) AS INTEGER) END AS paid
  FROM days d LEFT JOIN periods p USING (student_id)
  GROUP BY d.student_id, d.date_watched
),
students AS (
  SELECT DISTINCT student_id, NULLIF(UPPER(REGEXP_REPLACE(student_country, '^\s+|\s+$', '', 'g')), '') AS country FROM student_info
),
records AS (
  SELECT l.student_id, CAST(date_trunc('month', l.date_watched) AS DATE) AS month, s.country, l.course_id, p.paid, l.minutes_watched
  FROM student_learning l
  JOIN paid_days p ON p.student_id = l.student_id AND p.date_watched IS NOT DISTINCT FROM l.date_watched
  LEFT JOIN students s ON s.student_id = l.student_id
)
SELECT COALESCE(NULLIF(concat_ws('+',
           CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(country) = 0 THEN 'country' END,
           CASE WHEN GROUPING(course_id) = 0 THEN 'course_id' END, CASE WHEN GROUPING(paid) = 0 THEN 'paid' END), ''), 'all') AS level,
       month, country, course_id, paid, CAST(SUM(minutes_watched) AS DECIMAL(22,2)) AS minutes, COUNT(DISTINCT student_id) AS viewers
FROM records
GROUP BY CUBE (month, country, course_id, paid)
