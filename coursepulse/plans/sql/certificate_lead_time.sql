-- Days from first viewing of a course to its course certificate.
SELECT c.certificate_id, c.student_id, c.course_id, CAST(c.date_issued AS DATE) AS issue_date,
       (SELECT MIN(l.date_watched) FROM student_learning l WHERE l.student_id = c.student_id AND l.course_id = c.course_id) AS first_watched,
       CAST(CAST(c.date_issued AS DATE) - (SELECT MIN(l.date_watched) FROM student_learning l
            WHERE l.student_id = c.student_id AND l.course_id = c.course_id) AS INTEGER) AS lead_days
FROM student_certificates c WHERE c.certificate_type = 1
