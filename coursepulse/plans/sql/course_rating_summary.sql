-- Rating count, mean, star distribution and raters per course.
SELECT r.course_id, c.course_title, CAST(COUNT(*) AS BIGINT) AS ratings, AVG(r.course_rating) AS mean_rating,
       CAST(COUNT(*) FILTER (WHERE r.course_rating = 1) AS BIGINT) AS stars_1,
       CAST(COUNT(*) FILTER (WHERE r.course_rating = 2) AS BIGINT) AS stars_2,
       CAST(COUNT(*) FILTER (WHERE r.course_rating = 3) AS BIGINT) AS stars_3,
       CAST(COUNT(*) FILTER (WHERE r.course_rating = 4) AS BIGINT) AS stars_4,
       CAST(COUNT(*) FILTER (WHERE r.course_rating = 5) AS BIGINT) AS stars_5,
       CAST(COUNT(DISTINCT r.student_id) AS BIGINT) AS raters
FROM course_ratings r LEFT JOIN course_info c ON r.course_id = c.course_id
WHERE r.course_rating IS NOT NULL GROUP BY r.course_id, c.course_title
