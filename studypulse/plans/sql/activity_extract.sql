-- uses: eligible_enrollments
SELECT first_name, last_name, email, enrollment_id, student_id, product_code, class_code, class_start_date,
       enroll_start_date, enroll_exp_date, date_created, date_completed, status,
       activity_name AS sequence_name, activity_title AS sequence_title, activity_type, activity_subtype,
       total_items, total_scored_items, total_scored_items_answered, total_scored_items_answered_correct,
       activity_id AS sequence_id, total_scored_items_time_elapsed
FROM eligible_enrollments
LEFT JOIN (SELECT * FROM activities WHERE status = 'completed') USING (enrollment_id)
