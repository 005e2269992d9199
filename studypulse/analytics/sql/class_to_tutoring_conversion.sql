-- uses: eligible_enrollments, active_products
WITH firsts AS (
    SELECT student_id, family, min(enroll_start_date) AS bought
    FROM eligible_enrollments JOIN active_products USING (product_code)
    WHERE student_id IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(date_trunc('quarter', bought) AS DATE) AS class_quarter, count(*) FILTER (NOT undated) AS n_students,
       count(*) FILTER (days <= 30) AS n_within_30d, count(*) FILTER (days <= 90) AS n_within_90d,
       count(*) FILTER (days <= 365) AS n_within_365d, count(days) AS n_converted, avg(days) AS mean_days_to_tutoring,
       count(*) FILTER (undated) AS n_undated_tutoring
FROM (
    SELECT c.bought, CAST(t.bought AS DATE) - CAST(c.bought AS DATE) AS days,
           t.student_id IS NOT NULL AND t.bought IS NULL AS undated
    FROM firsts c LEFT JOIN firsts t ON t.student_id = c.student_id AND t.family = 'TUT'
    WHERE c.family = 'LoL' AND c.bought IS NOT NULL AND (t.bought <= c.bought) IS NOT TRUE
)
GROUP BY ALL
