-- uses: activity_detail, activity_lookup
WITH shown AS (
    SELECT e.enrollment_id, activity_id, history_db_id, activity_name
    FROM enrollments e LEFT JOIN activities a ON a.enrollment_id = e.enrollment_id AND a.status = 'completed'
),
listed AS (SELECT enrollment_id FROM shown LEFT JOIN activity_lookup ON assignment_name = activity_name)
SELECT enrollment_id, student_id, n_plain - n_placeholders AS n_attempts, n_placeholders,
       n_loaded - n_plain AS from_reloads, n_listed - n_loaded AS from_lookup,
       n_granted - n_listed AS from_access, n_detail_rows - n_granted AS from_families, n_detail_rows
FROM (SELECT enrollment_id, student_id, count(*) AS n_detail_rows FROM activity_detail GROUP BY ALL)
JOIN (SELECT enrollment_id, count(DISTINCT (activity_id, history_db_id)) AS n_plain, count(*) AS n_loaded,
             count(*) - count(activity_id) AS n_placeholders
      FROM shown GROUP BY ALL) USING (enrollment_id)
JOIN (SELECT enrollment_id, count(*) AS n_listed FROM listed GROUP BY ALL) USING (enrollment_id)
JOIN (SELECT enrollment_id, count(*) AS n_granted FROM listed JOIN course_access USING (enrollment_id) GROUP BY ALL)
    USING (enrollment_id)
WHERE n_detail_rows > n_plain
