-- uses: score_extract
SELECT *, row_number() OVER (PARTITION BY student_id, activity_name
                             ORDER BY date_completed, activity_id, history_db_id) AS attempt_no
FROM (
    SELECT activity_id, history_db_id, student_id, enrollment_id, activity_name, date_completed, score_value
    FROM score_extract
    WHERE student_id IS NOT NULL AND activity_name IS NOT NULL AND date_completed IS NOT NULL
      AND score_value BETWEEN 120 AND 180
    QUALIFY row_number() OVER (PARTITION BY activity_id, history_db_id
                               ORDER BY score_value DESC, date_completed, enrollment_id, activity_name) = 1
)
