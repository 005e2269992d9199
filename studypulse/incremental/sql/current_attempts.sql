SELECT * FROM activities
QUALIFY row_number() OVER (PARTITION BY activity_id, history_db_id ORDER BY loaded_at DESC) = 1
