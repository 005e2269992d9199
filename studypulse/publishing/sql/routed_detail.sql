-- uses: destination_codes, activity_detail
SELECT d.destination, a.*
FROM destination_codes d JOIN activity_detail a ON list_has_any(d.product_codes, a.tut_product_codes)
