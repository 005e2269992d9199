SELECT DISTINCT *, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month
FROM activities
WHERE enrollment_id IS NOT NULL
