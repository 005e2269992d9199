-- uses: tutoring_cohort
SELECT student_id,
       bool_or(regexp_matches(translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '(trash|staff)\.example')) AS by_email,
       bool_or(EXISTS (SELECT 1 FROM activities a
                       WHERE a.enrollment_id = c.enrollment_id AND a.potential_test_user)) AS by_flag,
       count(*) AS n_cohort_rows
FROM tutoring_cohort c
GROUP BY student_id
HAVING by_email OR by_flag
