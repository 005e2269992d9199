SELECT activity_id, history_db_id, score_name, CASE WHEN NOT isnan(score_value) THEN score_value END AS score_value,
       from_current_store
FROM (
    SELECT *, false AS from_current_store FROM legacy_scores WHERE history_db_id = 17 AND score_name = 'scaledScore'
    UNION ALL BY NAME
    SELECT *, true AS from_current_store FROM current_scores
    WHERE source_system = 'current' AND score_name IN ('scaledScore', '3-section-scaled_scaled-score')
)
