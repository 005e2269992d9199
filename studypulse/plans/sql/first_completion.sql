-- uses: tutoring_cohort, activity_lookup
SELECT student_id, sequence_name, date_completed, sequence_id, enrollment_id, category
FROM tutoring_cohort LEFT JOIN activity_lookup ON assignment_name = sequence_name
WHERE sequence_name IS NOT NULL AND date_completed >= enroll_start_date
QUALIFY row_number() OVER (PARTITION BY student_id, sequence_name
                           ORDER BY date_completed, sequence_id, enrollment_id, row_no) = 1
