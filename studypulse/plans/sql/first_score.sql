-- uses: score_blocks
SELECT student_id,
       first_block.activity_name AS first_activity_name,
       first_block.date_created AS first_date_created,
       first_block.total_items AS first_total_items,
       first_block.total_scored_items AS first_total_scored_items,
       first_block.total_scored_items_answered AS first_total_scored_items_answered,
       first_block.total_scored_items_answered_correct AS first_total_scored_items_answered_correct,
       first_block.score_value AS first_score_value
FROM score_blocks
WHERE first_block IS NOT NULL
