-- uses: eligible_enrollments, destination_codes
SELECT destination, student_id, first(email ORDER BY enroll_start_date NULLS LAST, enrollment_id) AS email,
       list_sort(list(DISTINCT enrollment_id)) AS enrollment_ids, max(enroll_exp_date) AS enroll_exp_date
FROM eligible_enrollments JOIN destination_codes ON list_contains(product_codes, product_code)
WHERE student_id IS NOT NULL
GROUP BY ALL
