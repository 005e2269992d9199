-- uses: first_attempt, student_profile
WITH blocks AS (
    SELECT *, struct_pack(activity_name, date_created, total_items, total_scored_items, total_scored_items_answered,
                          total_scored_items_answered_correct, score_value) AS block
    FROM first_attempt
)
SELECT student_id,
       first(block) FILTER (activity_name = 'lsac24pt153') AS diagnostics_block,
       first(block) FILTER (activity_name = 'lsac24pt154') AS midpoint_1_block,
       first(block) FILTER (activity_name = 'lsac24pt152') AS midpoint_2_block,
       first(block) FILTER (activity_name = 'lsac24pt155') AS final_block,
       first(block ORDER BY date_created, activity_name) FILTER (date_created IS NOT NULL) AS first_block,
       first(block ORDER BY score_value DESC, activity_name) FILTER (score_value IS NOT NULL) AS max_block
FROM student_profile LEFT JOIN blocks USING (student_id)
GROUP BY student_id
