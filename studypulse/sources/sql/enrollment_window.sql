WITH first_row AS (
    SELECT (SELECT range_start FROM date_range ORDER BY row_no LIMIT 1) AS range_start,
           (SELECT range_end FROM date_range ORDER BY row_no LIMIT 1) AS range_end
), typed AS (
    SELECT 'start' AS bound, split_part(trim(range_start, ' '), ' ', 1) AS word FROM first_row
    UNION ALL
    SELECT 'end', split_part(trim(range_end, ' '), ' ', 1) FROM first_row
), parsed AS (
    SELECT bound, coalesce(word, '') = '' AS is_blank,
           CAST(CASE WHEN contains(word, '0000') THEN NULL
                     WHEN regexp_full_match(word, '\d{4}-\d{2}-\d{2}') THEN try_strptime(word, '%Y-%m-%d')
                     WHEN regexp_full_match(word, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(word, '%m/%d/%Y')
                END AS DATE) AS day
    FROM typed
)
SELECT s.day AS window_start,
       CASE WHEN e.is_blank THEN CAST(s.day + INTERVAL 5 YEAR AS DATE) ELSE e.day END AS window_end
FROM parsed s JOIN parsed e ON s.bound = 'start' AND e.bound = 'end'
