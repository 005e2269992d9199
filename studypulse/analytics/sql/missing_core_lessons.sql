-- uses: core_lessons, student_profile, tutoring_cohort
WITH owed AS (
    SELECT student_id, unnest((SELECT list(core_lessons) FROM core_lessons), recursive := true) FROM student_profile
)
SELECT student_id, list_name, lesson_name,
       CAST(row_number() OVER (PARTITION BY student_id, list_name ORDER BY row_no) AS INTEGER) AS todo_no
FROM owed ANTI JOIN tutoring_cohort c ON c.student_id = owed.student_id AND c.sequence_name = lesson_name
