WITH people AS (
  SELECT DISTINCT student_id, date_registered AS r,
         NULLIF(UPPER(REGEXP_REPLACE(student_country, '^\s+|\s+$', '', 'g')), '') AS country
  FROM student_info WHERE date_registered <= DATE '2022-09-30'
),
flagged AS (
  SELECT date_trunc('month', r) AS month, country,
         EXISTS (SELECT 1 FROM student_engagement e WHERE e.student_id = p.student_id AND e.date_engaged BETWEEN r AND r + 6) AS started,
         EXISTS (SELECT 1 FROM student_purchases b WHERE b.student_id = p.student_id AND b.date_purchased BETWEEN r + 7 AND r + 30) AS bought
  FROM people p
  WHERE NOT EXISTS (SELECT 1 FROM student_purchases b WHERE b.student_id = p.student_id AND b.date_purchased < r + 7)
),
groups AS (
  SELECT month, country, count(*) AS n, count(*) FILTER (started) AS n1, count(*) FILTER (NOT started) AS n0,
         avg(CAST(bought AS INTEGER)) FILTER (started) AS p1, avg(CAST(bought AS INTEGER)) FILTER (NOT started) AS p0
  FROM flagged GROUP BY ALL HAVING n1 > 0 AND n0 > 0
),
months AS (
  SELECT month, sum(n) AS students, sum(n * (p1 - p0)) / sum(n) AS effect,
         sqrt(sum(n * n * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0))) / sum(n) AS e
  FROM groups GROUP BY month
)
SELECT CAST(month AS DATE) AS month, CAST(students AS BIGINT) AS students, round(effect, 9) AS effect,
       round(effect - 1.96 * e, 9) AS low, round(effect + 1.96 * e, 9) AS high
FROM months
