SELECT row_no, assignment_name, CASE WHEN trim(category, ' ') <> '' THEN category END AS category
FROM lesson_lists
WHERE trim(assignment_name, ' ') <> ''
