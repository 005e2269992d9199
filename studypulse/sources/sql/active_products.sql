SELECT * FROM product_lists WHERE active = 1 AND trim(product_code, ' ') <> '' AND family IN ('TUT', 'LoL')
