WITH events AS (
    SELECT NULL::TIMESTAMP AS changed_at, false AS deleted, * FROM enrollments
    UNION ALL BY NAME
    (SELECT DISTINCT ON (enrollment_id, changed_at) * EXCLUDE (change_id, loaded_at) FROM enrollment_changes
     ORDER BY change_id DESC)
),
states AS (
    SELECT enrollment_id, changed_at,
           if(deleted, NULL,
              struct_pack(person_id, product_id, class_id, status, created_on, start_date, expiration_date)) AS state
    FROM events
),
turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY enrollment_id ORDER BY changed_at NULLS FIRST)
)
SELECT enrollment_id, version_no, valid_from, valid_to, state.*
FROM (
    SELECT enrollment_id, count(state) OVER along AS version_no, changed_at AS valid_from,
           lead(changed_at) OVER along AS valid_to, state
    FROM turns WINDOW along AS (PARTITION BY enrollment_id ORDER BY changed_at NULLS FIRST)
)
WHERE state IS NOT NULL
