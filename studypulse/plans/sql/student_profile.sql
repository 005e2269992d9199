-- uses: tutoring_cohort
WITH ordered AS (
    SELECT DISTINCT student_id, first_name, last_name, email, enrollment_id, product_code, class_code,
           class_start_date, enroll_start_date, enroll_exp_date,
           dense_rank() OVER (PARTITION BY student_id
                              ORDER BY enroll_start_date NULLS LAST, cohort_part, enrollment_id) AS position
    FROM tutoring_cohort
), marked AS (
    SELECT *, position = min(position) OVER (PARTITION BY student_id, enrollment_id) AS new_enrollment,
              position = min(position) OVER (PARTITION BY student_id, product_code) AS new_product,
              position = min(position) OVER (PARTITION BY student_id, class_code) AS new_class
    FROM ordered
)
SELECT student_id,
       max(first_name) FILTER (position = 1) AS first_name,
       max(last_name) FILTER (position = 1) AS last_name,
       max(email) FILTER (position = 1) AS email,
       list(enrollment_id ORDER BY position) FILTER (new_enrollment) AS enrollment_ids,
       list(product_code ORDER BY position) FILTER (new_product) AS product_codes,
       coalesce(list(class_code ORDER BY position) FILTER (new_class AND class_code IS NOT NULL), []) AS class_codes,
       min(class_start_date) AS class_start_date,
       count(DISTINCT enrollment_id) AS n_enrollments,
       count(DISTINCT product_code) AS n_products,
       min(enroll_start_date) AS enroll_start_date,
       max(enroll_exp_date) AS enroll_exp_date
FROM marked
GROUP BY student_id
