-- uses: tutoring_cohort
SELECT student_id,
       nullif(count(DISTINCT name) FILTER (name IN (SELECT required_video FROM lesson_lists)), 0) AS n_videos,
       nullif(count(DISTINCT name) FILTER (name IN (SELECT perform_quiz FROM lesson_lists)), 0) AS n_perform_quizzes,
       nullif(count(DISTINCT name) FILTER (name IN (SELECT review_quiz FROM lesson_lists)), 0) AS n_review_quizzes
FROM (SELECT student_id, CASE WHEN trim(sequence_name, ' ') <> '' THEN sequence_name END AS name FROM tutoring_cohort)
GROUP BY student_id
