-- uses: current_attempts
SELECT * FROM current_attempts
WHERE status = 'completed' AND enrollment_id IS NOT NULL AND date_completed IS NOT NULL
