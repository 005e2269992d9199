-- uses: completions, scored_attempts
SELECT c.activity_id, c.history_db_id, c.enrollment_id, c.date_completed,
       s.activity_name AS prior_test, s.score_value AS prior_score, s.date_completed AS prior_time
FROM completions c
ASOF LEFT JOIN (
    SELECT * FROM scored_attempts
    QUALIFY row_number() OVER (PARTITION BY enrollment_id, date_completed
                               ORDER BY activity_id DESC, history_db_id DESC) = 1
) s ON s.enrollment_id = c.enrollment_id AND s.date_completed < c.date_completed
