WITH active AS (
    SELECT DISTINCT enrollment_id, floor((CAST(date_completed AS DATE) - CAST(start_date AS DATE)) / 7) AS week
    FROM activities a JOIN enrollments USING (enrollment_id)
    WHERE a.status = 'completed'
)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, CAST(e.week AS INTEGER) AS week_no,
       count(*) AS n_enrollments, count(a.week) AS n_active, count(a.week) / count(*) AS retention
FROM (SELECT *, unnest(range(26)) AS week FROM enrollments WHERE start_date IS NOT NULL) e
LEFT JOIN active a ON a.enrollment_id = e.enrollment_id AND a.week = e.week
GROUP BY ALL
