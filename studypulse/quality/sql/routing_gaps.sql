-- uses: tutoring_cohort, destination_codes, primary_tutoring_enrollment
WITH students AS (
    SELECT student_id, list(DISTINCT product_code) AS codes, any_value(tut_product_codes[1]) AS primary_code
    FROM tutoring_cohort LEFT JOIN primary_tutoring_enrollment USING (student_id)
    WHERE cohort_part = 0
    GROUP BY student_id
)
SELECT student_id, destination, if(destination IS NULL, 'unrouted', 'detail_only') AS gap, primary_code
FROM students LEFT JOIN destination_codes ON list_has_any(codes, product_codes)
WHERE list_contains(product_codes, primary_code) IS NOT TRUE
