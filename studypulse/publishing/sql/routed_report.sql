-- uses: destination_codes, student_report
SELECT d.destination, r.*
FROM destination_codes d JOIN student_report r ON list_contains(d.product_codes, r.tut_product_codes[1])
