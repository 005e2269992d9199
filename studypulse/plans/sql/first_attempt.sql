-- uses: score_extract, tutoring_cohort
SELECT student_id, activity_name, date_completed, activity_id, history_db_id, score_name, score_value, date_created,
       total_items, total_scored_items, total_scored_items_answered, total_scored_items_answered_correct
FROM score_extract
WHERE student_id IN (SELECT student_id FROM tutoring_cohort)
  AND activity_name IS NOT NULL AND date_completed IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY student_id, activity_name
    ORDER BY date_completed, activity_id, history_db_id, score_name, score_value, date_created,
             total_items, total_scored_items, total_scored_items_answered, total_scored_items_answered_correct) = 1
