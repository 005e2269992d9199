SELECT activity_name, count(DISTINCT (activity_id, history_db_id)) AS n_attempts,
       count(DISTINCT enrollment_id) AS n_enrollments, max(date_completed) AS last_completed,
       (SELECT arg_min(assignment_name, row_no) FROM lesson_lists
        WHERE translate(trim(assignment_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(activity_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ) AS near_match
FROM activities ANTI JOIN lesson_lists ON activity_name = assignment_name
WHERE status = 'completed' AND trim(activity_name, ' ') <> ''
GROUP BY activity_name
