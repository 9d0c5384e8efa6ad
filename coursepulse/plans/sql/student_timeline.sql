-- Every student's days by kind of event; exact copies of a record count once.
WITH records AS (
  SELECT student_id, date_registered AS event_date, 'registered' AS event_type FROM (SELECT DISTINCT * FROM student_info)
  UNION ALL SELECT student_id, date_purchased, 'purchased' FROM (SELECT DISTINCT * FROM student_purchases)
  UNION ALL SELECT student_id, date_refunded, 'refunded' FROM (SELECT DISTINCT * FROM student_purchases)
  UNION ALL SELECT student_id, date_watched, 'watched' FROM (SELECT DISTINCT * FROM student_learning)
  UNION ALL SELECT student_id, date_engaged, 'engaged' FROM (SELECT DISTINCT * FROM student_engagement)
  UNION ALL SELECT student_id, date_rated, 'rated' FROM (SELECT DISTINCT * FROM course_ratings)
  UNION ALL SELECT student_id, date_exam_completed, 'examined' FROM (SELECT DISTINCT * FROM student_exams)
  UNION ALL SELECT student_id, CAST(date_issued AS DATE), 'certified' FROM (SELECT DISTINCT * FROM student_certificates)
  UNION ALL SELECT student_id, date_enrolled, 'enrolled' FROM (SELECT DISTINCT * FROM student_career_track_enrollments)
),
counted AS (
  SELECT student_id, event_date, event_type, COUNT(*) AS events FROM records
  WHERE student_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT student_id, event_date, event_date - LAG(event_date) OVER (PARTITION BY student_id ORDER BY event_date) AS gap
  FROM (SELECT DISTINCT student_id, event_date FROM counted)
)
SELECT student_id, event_date, event_type, events, CAST(gap AS INTEGER) AS days_since_previous
FROM counted JOIN days USING (student_id, event_date)
