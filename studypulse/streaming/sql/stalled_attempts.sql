WITH opened AS (
    SELECT activity_id, history_db_id, enrollment_id, activity_name,
           loaded_at AS opened_at, loaded_at + INTERVAL 48 HOUR AS deadline
    FROM activities
    WHERE status = 'started'
    QUALIFY row_number() OVER (PARTITION BY activity_id, history_db_id ORDER BY loaded_at) = 1
)
SELECT * FROM opened o
WHERE deadline < (SELECT max(loaded_at) FROM activities)
  AND NOT EXISTS (SELECT 1 FROM activities a
                  WHERE a.activity_id = o.activity_id AND a.history_db_id = o.history_db_id
                    AND a.status IN ('completed', 'abandoned') AND a.loaded_at BETWEEN opened_at AND deadline)
