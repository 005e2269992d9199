SELECT * REPLACE (CASE WHEN regexp_full_match(trim(student_id, ' '), '[0-9]{1,18}')
                       THEN TRY_CAST(trim(student_id, ' ') AS BIGINT) END AS student_id)
FROM persons
