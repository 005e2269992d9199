-- uses: core_lessons, tutoring_cohort
SELECT list_name, CAST(row_number() OVER course AS INTEGER) AS lesson_no, lesson_name,
       count(DISTINCT student_id) AS n_completed,
       count(DISTINCT student_id) / (SELECT nullif(count(DISTINCT student_id), 0) FROM tutoring_cohort) AS completion_rate,
       lag(count(DISTINCT student_id)) OVER course - count(DISTINCT student_id) AS drop_from_previous
FROM core_lessons LEFT JOIN tutoring_cohort ON sequence_name = lesson_name
GROUP BY list_name, lesson_name, row_no
WINDOW course AS (PARTITION BY list_name ORDER BY row_no)
