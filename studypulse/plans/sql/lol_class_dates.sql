-- uses: tutoring_cohort
SELECT student_id, min(date_completed) AS lol_class_date, max(date_completed) AS lol_latest_date
FROM tutoring_cohort
WHERE cohort_part = 1 AND date_completed IS NOT NULL
GROUP BY student_id
