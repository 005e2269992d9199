-- uses: destination_codes, routed_report, routed_detail
SELECT destination, output, '20250430_2230' AS run_stamp,
       replace('Progress (9/15)_' || first_code || '_' || output || '__20250430_2230.csv', '/', '-') AS export_name,
       count(student_id) AS n_rows, count(DISTINCT student_id) AS n_students
FROM (SELECT *, unnest(['Report_score_Activity', 'Activities']) AS output FROM destination_codes)
LEFT JOIN (
    SELECT destination, 'Report_score_Activity' AS output, student_id FROM routed_report
    UNION ALL
    SELECT destination, 'Activities', student_id FROM routed_detail
) USING (destination, output)
GROUP BY destination, output, first_code
