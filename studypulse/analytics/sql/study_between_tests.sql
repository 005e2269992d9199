-- uses: completions, scored_attempts
WITH intervals AS (
    SELECT activity_id, history_db_id, enrollment_id, lag(date_completed) OVER history AS from_time,
           date_completed AS to_time, score_value - lag(score_value) OVER history AS score_change
    FROM scored_attempts
    WINDOW history AS (PARTITION BY enrollment_id ORDER BY date_completed, activity_id, history_db_id)
    QUALIFY from_time IS NOT NULL
)
SELECT i.*, count(c.activity_id) AS n_completions, count(*) FILTER (activity_type = 'lesson') AS n_lessons,
       CAST(sum(greatest(total_scored_items_answered, 0)) AS BIGINT) AS items_answered
FROM intervals i
LEFT JOIN completions c
  ON c.enrollment_id = i.enrollment_id AND c.date_completed > from_time AND c.date_completed < to_time
GROUP BY ALL
