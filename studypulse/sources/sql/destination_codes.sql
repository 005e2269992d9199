-- uses: active_products
SELECT destination, list(product_code ORDER BY row_no) AS product_codes, arg_min(product_code, row_no) AS first_code
FROM active_products
WHERE family = 'TUT' AND trim(destination, ' ') <> ''
GROUP BY destination
