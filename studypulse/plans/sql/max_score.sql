-- uses: score_blocks
SELECT student_id,
       max_block.activity_name AS max_activity_name,
       max_block.date_created AS max_date_created,
       max_block.total_items AS max_total_items,
       max_block.total_scored_items AS max_total_scored_items,
       max_block.total_scored_items_answered AS max_total_scored_items_answered,
       max_block.total_scored_items_answered_correct AS max_total_scored_items_answered_correct,
       max_block.score_value AS max_score_value
FROM score_blocks
WHERE max_block IS NOT NULL
