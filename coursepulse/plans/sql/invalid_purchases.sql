-- Purchases that break a basic rule, one row per reason.
WITH p AS (SELECT DISTINCT * FROM student_purchases),
s AS (SELECT DISTINCT student_id, date_registered FROM student_info)
SELECT p.purchase_id, p.student_id, 'unknown_plan' AS reason FROM p
 WHERE p.purchase_type IS NULL OR p.purchase_type NOT IN (0, 1, 2)
UNION ALL
SELECT p.purchase_id, p.student_id, 'refund_before_purchase' FROM p WHERE p.date_refunded < p.date_purchased
UNION ALL
SELECT p.purchase_id, p.student_id, 'unregistered_buyer' FROM p
 WHERE p.student_id NOT IN (SELECT student_id FROM s)
UNION ALL
SELECT p.purchase_id, p.student_id, 'before_registration' FROM p JOIN s ON p.student_id = s.student_id
 WHERE p.date_purchased < s.date_registered
