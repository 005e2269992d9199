-- uses: scorable_enrollments
SELECT enrollment_id, student_id, enroll_start_date, activity_id, history_db_id, source_system, template_id,
       activity_name, activity_title, activity_type, template_name, date_created, date_completed, status,
       potential_test_user, total_items, total_scored_items, total_scored_items_time_elapsed,
       total_scored_items_answered, total_scored_items_answered_correct, score_name,
       CASE WHEN NOT isnan(score_value) THEN score_value END AS score_value
FROM scorable_enrollments
JOIN (
    SELECT a.*, score_name, score_value
    FROM activities a JOIN legacy_scores USING (activity_id, history_db_id)
    WHERE history_db_id = 17 AND score_name = 'scaledScore'
    UNION ALL
    SELECT a.*, score_name, score_value
    FROM activities a JOIN current_scores USING (activity_id, history_db_id, source_system)
    WHERE source_system = 'current' AND score_name IN ('scaledScore', '3-section-scaled_scaled-score')
) USING (enrollment_id)
WHERE status = 'completed'
