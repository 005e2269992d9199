WITH uses AS (
    SELECT 'enrollment_person' AS link, person_id AS id, 0 AS db,
           person_id IN (SELECT person_id FROM persons) AS found FROM enrollments
    UNION ALL
    SELECT 'enrollment_product', product_id, 0, product_id IN (SELECT product_id FROM products) FROM enrollments
    UNION ALL
    SELECT 'enrollment_class', class_id, 0, class_id IN (SELECT class_id FROM classes) FROM enrollments
    UNION ALL
    SELECT link, enrollment_id, 0, enrollment_id IN (SELECT enrollment_id FROM enrollments)
    FROM (SELECT 'access_enrollment' AS link, enrollment_id FROM course_access
          UNION ALL SELECT 'billing_enrollment', enrollment_id FROM billing_transactions
          UNION ALL SELECT 'activity_enrollment', enrollment_id FROM activities)
    UNION ALL
    SELECT link, activity_id, history_db_id,
           EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = s.activity_id AND a.history_db_id = s.history_db_id)
    FROM (SELECT 'legacy_attempt' AS link, activity_id, history_db_id FROM legacy_scores
          UNION ALL SELECT 'current_attempt', activity_id, history_db_id FROM current_scores) s
), links AS (
    SELECT unnest(['enrollment_person', 'enrollment_product', 'enrollment_class', 'access_enrollment',
                   'billing_enrollment', 'activity_enrollment', 'legacy_attempt', 'current_attempt']) AS name
)
SELECT name AS link, count(uses.link) AS n_rows,
       count(uses.link) FILTER (id IS NULL OR db IS NULL) AS n_null,
       count(*) FILTER (id IS NOT NULL AND db IS NOT NULL AND NOT found) AS n_dangling,
       count(DISTINCT (id, db)) FILTER (id IS NOT NULL AND db IS NOT NULL AND NOT found) AS n_dangling_keys
FROM links LEFT JOIN uses ON uses.link = name
GROUP BY name
