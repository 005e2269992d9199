-- uses: tutoring_cohort
SELECT student_id, [product_code] AS tut_product_codes, [enrollment_id] AS tut_enrollment_ids
FROM tutoring_cohort
WHERE cohort_part = 0 AND enroll_start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY enroll_start_date, enrollment_id) = 1
