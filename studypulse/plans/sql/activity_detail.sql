-- uses: tutoring_cohort, activity_lookup, tutoring_lists
SELECT c.* EXCLUDE (cohort_part), category, assignment_name, tut_product_codes, tut_enrollment_ids
FROM tutoring_cohort c
LEFT JOIN activity_lookup ON assignment_name = sequence_name
JOIN tutoring_lists USING (student_id)
