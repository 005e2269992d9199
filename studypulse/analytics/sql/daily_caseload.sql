-- uses: eligible_enrollments, destination_codes
WITH covered AS (
    SELECT destination, student_id, enrollment_id,
           CAST(unnest(generate_series(CAST(enroll_start_date AS DATE), CAST(enroll_exp_date AS DATE), INTERVAL 1 DAY))
                AS DATE) AS day
    FROM eligible_enrollments JOIN destination_codes ON list_contains(product_codes, product_code)
    WHERE student_id IS NOT NULL
), students AS (
    SELECT destination, student_id, day, count(DISTINCT enrollment_id) AS n,
           lag(day) OVER (PARTITION BY destination, student_id ORDER BY day) IS DISTINCT FROM day - 1 AS is_new
    FROM covered
    GROUP BY destination, student_id, day
)
SELECT destination, day, CAST(sum(n) AS BIGINT) AS n_enrollments, count(*) AS n_students, count(*) FILTER (is_new) AS n_new
FROM students
GROUP BY ALL
