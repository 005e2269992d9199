WITH events AS (
    SELECT DISTINCT enrollment_id, activity_id, history_db_id, date_completed
    FROM activities
    WHERE status = 'completed' AND enrollment_id IS NOT NULL AND date_completed IS NOT NULL
), gaps AS (
    SELECT *, date_completed > lag(date_completed) OVER (PARTITION BY enrollment_id ORDER BY date_completed)
                               + INTERVAL 60 MINUTE AS after_gap
    FROM events
)
SELECT enrollment_id, min(date_completed) AS session_start, max(date_completed) AS session_end, count(*) AS n_events
FROM (SELECT *, sum(if(after_gap, 1, 0)) OVER (PARTITION BY enrollment_id ORDER BY date_completed) AS session_no
      FROM gaps)
GROUP BY enrollment_id, session_no
