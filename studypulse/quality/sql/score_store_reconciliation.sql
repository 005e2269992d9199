WITH old AS (
    SELECT activity_id, history_db_id, max(score_value) AS legacy_value, count(DISTINCT score_value) AS n_legacy
    FROM legacy_scores WHERE score_name = 'scaledScore' AND NOT isnan(score_value) GROUP BY ALL
), new AS (
    SELECT activity_id, history_db_id, max(score_value) AS current_value, count(DISTINCT score_value) AS n_current
    FROM current_scores WHERE score_name = 'scaledScore' AND NOT isnan(score_value) GROUP BY ALL
)
SELECT activity_id, history_db_id, legacy_value, current_value,
       CASE WHEN n_legacy > 1 OR n_current > 1 THEN 'ambiguous'
            WHEN current_value IS NULL THEN 'legacy_only'
            WHEN legacy_value IS NULL THEN 'current_only'
            WHEN legacy_value = current_value THEN 'agree'
            ELSE 'differ' END AS verdict
FROM old FULL JOIN new USING (activity_id, history_db_id)
WHERE activity_id IS NOT NULL AND history_db_id IS NOT NULL
