WITH spine AS (
  SELECT student_id, last_day(CAST(unnest(generate_series(date_trunc('month', date_registered), TIMESTAMP '2022-10-01', INTERVAL 1 MONTH)) AS DATE)) AS d
  FROM (SELECT DISTINCT student_id, date_registered FROM student_info)
),
plans(purchase_type, months) AS (VALUES (0, 1), (1, 3), (2, 12)),
bought AS (
  SELECT DISTINCT purchase_id, student_id, date_purchased AS p, date_refunded AS r, CAST(date_purchased + to_months(months) AS DATE) AS e
  FROM student_purchases LEFT JOIN plans USING (purchase_type)
),
viewing AS (
  SELECT s.student_id, s.d, sum(minutes_watched) FILTER (date_trunc('month', date_watched) = date_trunc('month', d)) AS m,
         sum(minutes_watched) AS t, count(DISTINCT course_id) AS c
  FROM spine s JOIN student_learning l ON l.student_id = s.student_id AND date_watched <= d GROUP BY ALL
),
engaged AS (
  SELECT s.student_id, s.d, count(DISTINCT date_engaged) AS n FROM spine s JOIN student_engagement e
  ON e.student_id = s.student_id AND date_trunc('month', date_engaged) = date_trunc('month', d) GROUP BY ALL
),
passed AS (
  SELECT s.student_id, s.d, count(DISTINCT exam_id) AS n FROM spine s JOIN student_exams e
  ON e.student_id = s.student_id AND exam_passed = 1 AND date_exam_completed <= d GROUP BY ALL
),
certified AS (
  SELECT s.student_id, s.d, count(*) AS n FROM spine s JOIN student_certificates c
  ON c.student_id = s.student_id AND CAST(date_issued AS DATE) <= d GROUP BY ALL
),
buying AS (
  SELECT s.student_id, s.d, count(*) FILTER (p <= d) AS n,
         bool_or(p <= d AND d <= CASE WHEN r <= d THEN r ELSE e END) AS subscribed,
         bool_or(date_trunc('month', p) = date_trunc('month', d) + INTERVAL 1 MONTH) AS next
  FROM spine s JOIN bought b ON b.student_id = s.student_id GROUP BY ALL
)
SELECT student_id, d AS month, CAST(coalesce(v.m, 0) AS DECIMAL(22,2)) AS minutes_month, CAST(coalesce(v.t, 0) AS DECIMAL(22,2)) AS minutes_total,
       coalesce(v.c, 0) AS courses, coalesce(g.n, 0) AS engaged_days, coalesce(x.n, 0) AS exams_passed, coalesce(c.n, 0) AS certificates,
       coalesce(b.n, 0) AS purchases, CAST(coalesce(b.subscribed, false) AS INTEGER) AS subscribed,
       CASE WHEN d < DATE '2022-10-31' THEN CAST(coalesce(b.next, false) AS INTEGER) END AS buys_next_month
FROM spine LEFT JOIN viewing v USING (student_id, d) LEFT JOIN engaged g USING (student_id, d) LEFT JOIN passed x USING (student_id, d)
LEFT JOIN certified c USING (student_id, d) LEFT JOIN buying b USING (student_id, d)
