-- uses: active_products, enrollment_window, numbered_persons
SELECT first_name, last_name, email, enrollment_id, student_id,
       created_on AS enroll_start_date, expiration_date AS enroll_exp_date, product_code
FROM enrollments
JOIN course_access USING (enrollment_id)
JOIN products USING (product_id)
JOIN numbered_persons USING (person_id)
WHERE product_code IN (SELECT product_code FROM active_products)
  AND start_date BETWEEN (SELECT window_start FROM enrollment_window) AND (SELECT window_end FROM enrollment_window)
  AND NOT (contains(email, 'trash.example') AND contains(email, 'staff.example'))
