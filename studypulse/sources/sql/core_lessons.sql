SELECT list_name, lesson_name, min(row_no) AS row_no
FROM (UNPIVOT lesson_lists ON required_video, perform_quiz, review_quiz INTO NAME list_name VALUE lesson_name)
WHERE trim(lesson_name, ' ') <> ''
GROUP BY ALL
