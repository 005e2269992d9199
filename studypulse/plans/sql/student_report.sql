-- uses: activity_report, lol_class_dates, practice_test_count, score_blocks, core_lesson_counts, primary_tutoring_enrollment
SELECT student_id, first_name, last_name, email, enrollment_ids, product_codes, class_codes, class_start_date,
       n_enrollments, n_products, enroll_start_date, enroll_exp_date,
       struct_pack(video_count, quiz_count, test_count, drill_count, live_count, workshop_count) AS category_counts,
       lol_class_date, three_digit_pt_count,
       diagnostics_block, midpoint_1_block, midpoint_2_block, final_block, first_block, max_block,
       n_videos, n_perform_quizzes, n_review_quizzes, tut_product_codes, tut_enrollment_ids
FROM activity_report
LEFT JOIN lol_class_dates USING (student_id)
LEFT JOIN practice_test_count USING (student_id)
LEFT JOIN score_blocks USING (student_id)
LEFT JOIN core_lesson_counts USING (student_id)
LEFT JOIN primary_tutoring_enrollment USING (student_id)
