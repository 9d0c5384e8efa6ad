WITH bought AS (SELECT DISTINCT purchase_id, student_id, date_purchased FROM student_purchases),
watched AS (
    SELECT student_id, date_watched, course_id, sum(coalesce(minutes_watched, 0)) AS minutes
    FROM student_learning WHERE date_watched IS NOT NULL GROUP BY ALL
),
last_day AS (
    SELECT b.purchase_id, max(w.date_watched) AS last_watched
    FROM bought b JOIN watched w ON w.student_id = b.student_id AND w.date_watched <= b.date_purchased
    GROUP BY 1
),
course AS (
    SELECT l.purchase_id, l.last_watched, w.course_id,
        row_number() OVER (PARTITION BY l.purchase_id ORDER BY w.minutes DESC, w.course_id) AS place
    FROM last_day l JOIN bought b USING (purchase_id)
    JOIN watched w ON w.student_id = b.student_id AND w.date_watched = l.last_watched
)
SELECT b.purchase_id, b.student_id, b.date_purchased, c.last_watched, c.course_id AS last_course_id,
    CAST(b.date_purchased - c.last_watched AS INTEGER) AS days_before
FROM bought b LEFT JOIN course c ON c.purchase_id = b.purchase_id AND c.place = 1
