-- uses: scored_attempts
SELECT student_id, row_number() OVER history AS test_no, activity_id, history_db_id, date_completed, score_value,
       score_value - lag(score_value) OVER history AS score_change,
       avg(score_value) OVER (history ROWS 2 PRECEDING) AS recent_mean,
       max(score_value) OVER history AS best_so_far,
       coalesce(score_value > max(score_value) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
           AS is_personal_best
FROM scored_attempts
WINDOW history AS (PARTITION BY student_id ORDER BY date_completed, activity_id, history_db_id)
