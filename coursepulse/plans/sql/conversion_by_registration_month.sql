-- Share of each registration month's students who bought by the cutoff.
WITH s AS (SELECT DISTINCT student_id, date_registered FROM student_info),
b AS (SELECT DISTINCT student_id FROM student_purchases WHERE date_purchased <= DATE '2022-10-31')
SELECT CAST(date_trunc('month', s.date_registered) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS registered,
       CAST(COUNT(b.student_id) AS BIGINT) AS converted, COUNT(b.student_id) / COUNT(*) AS conversion_rate
FROM s LEFT JOIN b ON s.student_id = b.student_id GROUP BY 1
