-- uses: tutoring_cohort
SELECT student_id, list_sort(list(DISTINCT product_code)) AS tut_product_codes,
       list_sort(list(DISTINCT enrollment_id)) AS tut_enrollment_ids
FROM tutoring_cohort
WHERE cohort_part = 0
GROUP BY student_id
