-- uses: active_products, enrollment_window, numbered_persons, tutoring_cohort
SELECT enrollment_id,
       CASE WHEN n_access IS NULL THEN 'no_access'
            WHEN (product_code IN (SELECT product_code FROM active_products)) IS NOT TRUE THEN 'product'
            WHEN (start_date BETWEEN (SELECT window_start FROM enrollment_window)
                                 AND (SELECT window_end FROM enrollment_window)) IS NOT TRUE THEN 'window'
            WHEN email IS NULL OR (contains(email, 'trash.example') AND contains(email, 'staff.example')) THEN 'email'
            WHEN status IS NULL OR status IN ('Drop', 'Freeze') THEN 'status'
            WHEN (enrollment_id NOT IN (SELECT enrollment_id FROM billing_transactions WHERE code = '476'))
                 IS NOT TRUE THEN 'billing'
            WHEN student_id IS NULL THEN 'no_student_id'
            WHEN student_id NOT IN (SELECT student_id FROM tutoring_cohort) THEN 'lol_only'
            ELSE 'in_cohort' END AS outcome,
       coalesce(n_access, 0) AS n_access
FROM enrollments
LEFT JOIN (SELECT enrollment_id, count(*) AS n_access FROM course_access GROUP BY 1) USING (enrollment_id)
LEFT JOIN products USING (product_id)
LEFT JOIN numbered_persons USING (person_id)
