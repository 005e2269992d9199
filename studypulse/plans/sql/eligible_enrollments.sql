-- uses: scorable_enrollments
SELECT s.*, class_code, class_start_date
FROM scorable_enrollments s
JOIN enrollments e USING (enrollment_id)
LEFT JOIN classes USING (class_id)
WHERE e.status <> 'Drop' AND e.status <> 'Freeze'
  AND NOT EXISTS (SELECT 1 FROM billing_transactions b WHERE b.code = '476' AND b.enrollment_id = s.enrollment_id)
  AND NOT EXISTS (SELECT 1 FROM billing_transactions b WHERE b.code = '476' AND b.enrollment_id IS NULL)
