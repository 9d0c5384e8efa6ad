-- Days from a student's first enrolment in a track to the first certificate for it.
WITH pairs AS (
  SELECT track_id, student_id, MIN(date_enrolled) AS enrolled_on,
         (SELECT MIN(CAST(c.date_issued AS DATE)) FROM student_certificates c
          WHERE c.certificate_type = 2 AND c.student_id = e.student_id AND c.track_id = e.track_id) AS certified_on
  FROM student_career_track_enrollments e GROUP BY track_id, student_id
)
SELECT track_id, COUNT(*) AS enrolled, COUNT(certified_on) AS certified,
       COUNT(*) FILTER (WHERE certified_on < enrolled_on) AS certified_before,
       CAST(MEDIAN(certified_on - enrolled_on) FILTER (WHERE certified_on >= enrolled_on) AS DOUBLE) AS median_days,
       AVG(certified_on - enrolled_on) FILTER (WHERE certified_on >= enrolled_on) AS mean_days
FROM pairs GROUP BY track_id
