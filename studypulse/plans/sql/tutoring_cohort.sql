-- uses: activity_extract, active_products
WITH tutoring AS (
    SELECT * FROM activity_extract
    WHERE student_id IS NOT NULL AND product_code IN (SELECT product_code FROM active_products WHERE family = 'TUT')
)
SELECT *, 0 AS cohort_part FROM tutoring
UNION ALL
SELECT *, 1 FROM activity_extract
WHERE product_code IN (SELECT product_code FROM active_products WHERE family = 'LoL')
  AND student_id IN (SELECT student_id FROM tutoring)
