-- Days from registration to first engagement, per registration month.
WITH s AS (SELECT DISTINCT student_id, date_registered FROM student_info),
l AS (
  SELECT s.student_id, s.date_registered,
         (SELECT MIN(e.date_engaged) FROM student_engagement e WHERE e.student_id = s.student_id AND e.date_engaged >= s.date_registered)
           - s.date_registered AS lag
  FROM s
)
SELECT CAST(date_trunc('month', date_registered) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS registered,
       CAST(COUNT(lag) AS BIGINT) AS onboarded, CAST(COUNT(*) FILTER (WHERE lag = 0) AS BIGINT) AS onboarded_same_day,
       CAST(COUNT(*) FILTER (WHERE lag <= 7) AS BIGINT) AS onboarded_within_7, AVG(lag) AS mean_lag_days
FROM l GROUP BY 1
