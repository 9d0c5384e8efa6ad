WITH watched AS (
    SELECT course_id, date_watched AS day, sum(coalesce(minutes_watched, 0)) AS minutes
    FROM student_learning WHERE date_watched <= DATE '2022-10-31' GROUP BY ALL
),
days AS (
    SELECT course_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM watched GROUP BY course_id
),
filled AS (SELECT course_id, day, CAST(coalesce(minutes, 0) AS DOUBLE) AS minutes FROM days LEFT JOIN watched USING (course_id, day)),
judged AS (
    SELECT a.course_id, a.day, a.minutes, median(b.minutes) AS usual
    FROM filled a JOIN filled b ON b.course_id = a.course_id AND abs(b.day - a.day) IN (7, 14, 21, 28)
    GROUP BY ALL
),
spreads AS (SELECT course_id, median(abs(minutes - usual)) AS spread FROM judged GROUP BY course_id)
SELECT course_id, day, CAST(minutes AS DECIMAL(22, 2)) AS minutes, usual, (minutes - usual) / spread AS score
FROM judged JOIN spreads USING (course_id)
WHERE spread > 0 AND abs(minutes - usual) > 6 * spread + 1e-7
