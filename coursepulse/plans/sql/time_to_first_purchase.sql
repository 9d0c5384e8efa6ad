-- Days from registration to first purchase per registered buyer.
SELECT s.student_id, s.date_registered, f.first_purchase_date,
       CAST(f.first_purchase_date - s.date_registered AS INTEGER) AS days_to_first_purchase
FROM (SELECT DISTINCT student_id, date_registered FROM student_info) s
JOIN (SELECT student_id, MIN(date_purchased) AS first_purchase_date FROM student_purchases GROUP BY student_id) f
  ON s.student_id = f.student_id
