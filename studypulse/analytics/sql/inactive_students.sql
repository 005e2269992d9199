-- uses: student_profile, tutoring_cohort
SELECT student_id, email, enroll_exp_date, last_completed,
       CAST(DATE '2025-05-01' - CAST(coalesce(last_completed, enroll_start_date) AS DATE) AS INTEGER) AS idle_days
FROM student_profile
LEFT JOIN (SELECT student_id, max(date_completed) AS last_completed FROM tutoring_cohort
           WHERE date_completed < TIMESTAMP '2025-05-01' GROUP BY student_id) USING (student_id)
WHERE (enroll_exp_date IS NULL OR enroll_exp_date >= TIMESTAMP '2025-05-01') AND idle_days >= 14
