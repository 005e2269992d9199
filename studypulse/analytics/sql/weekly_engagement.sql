-- uses: completions
WITH weekly AS (
    SELECT product_code, date_trunc('week', date_completed) AS week, count(*) AS n, count(DISTINCT enrollment_id) AS e
    FROM completions JOIN enrollments USING (enrollment_id) JOIN products USING (product_id)
    WHERE product_code IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT product_code, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM weekly GROUP BY 1
)
SELECT product_code, CAST(week AS DATE) AS week_start, coalesce(n, 0) AS n_completions, coalesce(e, 0) AS n_enrollments,
       coalesce(n, 0) - lag(coalesce(n, 0)) OVER series AS weekly_change,
       CAST(sum(n) OVER series AS BIGINT) AS running_completions
FROM calendar LEFT JOIN weekly USING (product_code, week)
WINDOW series AS (PARTITION BY product_code ORDER BY week)
