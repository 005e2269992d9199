-- uses: completions
SELECT from_name, to_name, count(*) AS n_transitions, count(DISTINCT enrollment_id) AS n_enrollments,
       count(*) / sum(count(*)) OVER (PARTITION BY from_name) AS share
FROM (
    SELECT enrollment_id, activity_name AS from_name,
           lead(activity_name) OVER (PARTITION BY enrollment_id ORDER BY date_completed, activity_id, history_db_id)
               AS to_name
    FROM completions
    WHERE activity_name IS NOT NULL
)
WHERE to_name IS NOT NULL
GROUP BY from_name, to_name
