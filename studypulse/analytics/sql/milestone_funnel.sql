-- uses: student_profile, first_attempt
SELECT CAST(date_trunc('quarter', enroll_start_date) AS DATE) AS start_quarter, count(*) AS n_students,
       count(a.student_id) AS n_diagnostics, count(b.student_id) AS n_midpoint_1,
       count(c.student_id) AS n_midpoint_2, count(d.student_id) AS n_final,
       avg(CAST(d.date_completed AS DATE) - CAST(a.date_completed AS DATE)) AS mean_days_to_final
FROM student_profile p
LEFT JOIN first_attempt a ON a.student_id = p.student_id AND a.activity_name = 'lsac24pt153'
LEFT JOIN first_attempt b
  ON b.student_id = a.student_id AND b.activity_name = 'lsac24pt154' AND b.date_completed > a.date_completed
LEFT JOIN first_attempt c
  ON c.student_id = b.student_id AND c.activity_name = 'lsac24pt152' AND c.date_completed > b.date_completed
LEFT JOIN first_attempt d
  ON d.student_id = c.student_id AND d.activity_name = 'lsac24pt155' AND d.date_completed > c.date_completed
GROUP BY 1
