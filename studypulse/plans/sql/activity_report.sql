-- uses: student_profile, first_completion
SELECT *
FROM student_profile
LEFT JOIN (
    SELECT student_id,
           nullif(count(*) FILTER (category = 'Video'), 0) AS video_count,
           nullif(count(*) FILTER (category = 'Quiz'), 0) AS quiz_count,
           nullif(count(*) FILTER (category = 'Test'), 0) AS test_count,
           nullif(count(*) FILTER (category = 'Drill'), 0) AS drill_count,
           nullif(count(*) FILTER (category = 'Live'), 0) AS live_count,
           nullif(count(*) FILTER (category = 'Workshop'), 0) AS workshop_count
    FROM first_completion
    GROUP BY student_id
) USING (student_id)
