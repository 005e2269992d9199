-- uses: first_completion
SELECT student_id, category, count(*) AS n_activities, max(date_completed) AS latest_first_completion
FROM first_completion
WHERE category IS NOT NULL
GROUP BY student_id, category
