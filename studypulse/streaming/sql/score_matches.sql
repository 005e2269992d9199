SELECT s.activity_id, s.history_db_id, s.loaded_at AS score_loaded_at, s.score_value,
       a.loaded_at AS activity_loaded_at, a.enrollment_id, a.activity_name
FROM current_scores s
LEFT JOIN activities a
  ON a.activity_id = s.activity_id AND a.history_db_id = s.history_db_id AND a.status = 'completed'
 AND a.loaded_at BETWEEN s.loaded_at - INTERVAL 24 HOUR AND s.loaded_at + INTERVAL 24 HOUR
WHERE s.source_system = 'current' AND s.score_name = 'scaledScore' AND s.score_value BETWEEN 120 AND 180
  AND s.activity_id IS NOT NULL AND s.history_db_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.activity_id, s.history_db_id, s.loaded_at, s.score_value
                           ORDER BY a.loaded_at) = 1
