-- uses: student_profile, first_attempt
SELECT student_id,
       nullif(count(*) FILTER (regexp_matches(activity_name, '[lL][sS][aA][cC][^\n]*[0-9]{3}\n?\z')), 0)
           AS three_digit_pt_count
FROM student_profile LEFT JOIN first_attempt USING (student_id)
GROUP BY student_id
