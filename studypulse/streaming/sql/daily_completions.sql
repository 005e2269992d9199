SELECT CAST(date_completed AS DATE) AS day, activity_type,
       count(DISTINCT (activity_id, history_db_id)) AS n_attempts, count(DISTINCT enrollment_id) AS n_enrollments
FROM activities
WHERE status = 'completed' AND loaded_at >= date_completed AND loaded_at <= date_completed + INTERVAL 72 HOUR
GROUP BY ALL
