-- uses: activity_lookup
WITH coded AS (SELECT * FROM product_lists WHERE active = 1 AND trim(product_code, ' ') <> '')
SELECT 'product_lists' AS sheet, row_no, 'blank_code' AS issue
FROM product_lists WHERE active = 1 AND row_no NOT IN (SELECT row_no FROM coded)
UNION ALL
SELECT 'product_lists', row_no, 'unknown_code' FROM coded ANTI JOIN products USING (product_code)
UNION ALL
SELECT 'product_lists', row_no, 'both_families' FROM coded
WHERE product_code IN (SELECT product_code FROM coded WHERE family = 'TUT'
                       INTERSECT SELECT product_code FROM coded WHERE family = 'LoL')
UNION ALL
SELECT 'product_lists', row_no, 'no_destination' FROM coded
WHERE family = 'TUT' AND coalesce(trim(destination, ' '), '') = ''
UNION ALL
SELECT 'product_lists', row_no, 'repeated_row' FROM coded
QUALIFY row_number() OVER (PARTITION BY family, product_code, destination ORDER BY row_no) > 1
UNION ALL
SELECT 'lesson_lists', row_no, 'no_category' FROM activity_lookup WHERE category IS NULL
UNION ALL
SELECT 'lesson_lists', row_no, 'repeated_name' FROM activity_lookup
QUALIFY row_number() OVER (PARTITION BY assignment_name ORDER BY row_no) > 1
UNION ALL
SELECT 'lesson_lists', row_no, 'never_seen' FROM activity_lookup ANTI JOIN activities ON activity_name = assignment_name
