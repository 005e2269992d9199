SELECT activity_id, history_db_id, loaded_at, enrollment_id, string_split(broken, ',') AS reasons
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN enrollment_id IS NULL OR enrollment_id NOT IN (SELECT enrollment_id FROM enrollments)
             THEN 'no_enrollment' END,
        CASE WHEN coalesce(trim(activity_name, ' '), '') = '' THEN 'no_name' END,
        CASE WHEN coalesce(status, '') NOT IN ('completed', 'started', 'abandoned') THEN 'bad_status' END,
        CASE WHEN status = 'completed' AND date_completed IS NULL THEN 'no_completion_date' END,
        CASE WHEN date_completed < date_created THEN 'dates_reversed' END,
        CASE WHEN total_items < 0 OR total_scored_items < 0 OR total_scored_items_answered < 0
               OR total_scored_items_answered_correct < 0 OR total_scored_items_time_elapsed < 0
             THEN 'negative_counter' END,
        CASE WHEN total_scored_items > total_items OR total_scored_items_answered > total_scored_items
               OR total_scored_items_answered_correct > total_scored_items_answered
             THEN 'counters_inconsistent' END) AS broken
    FROM activities
)
WHERE broken <> ''
