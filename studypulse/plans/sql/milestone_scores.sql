-- uses: score_blocks
SELECT student_id,
       diagnostics_block.activity_name AS diagnostics_activity_name,
       diagnostics_block.date_created AS diagnostics_date_created,
       diagnostics_block.total_items AS diagnostics_total_items,
       diagnostics_block.total_scored_items AS diagnostics_total_scored_items,
       diagnostics_block.total_scored_items_answered AS diagnostics_total_scored_items_answered,
       diagnostics_block.total_scored_items_answered_correct AS diagnostics_total_scored_items_answered_correct,
       diagnostics_block.score_value AS diagnostics_score_value,
       midpoint_1_block.activity_name AS midpoint_1_activity_name,
       midpoint_1_block.date_created AS midpoint_1_date_created,
       midpoint_1_block.total_items AS midpoint_1_total_items,
       midpoint_1_block.total_scored_items AS midpoint_1_total_scored_items,
       midpoint_1_block.total_scored_items_answered AS midpoint_1_total_scored_items_answered,
       midpoint_1_block.total_scored_items_answered_correct AS midpoint_1_total_scored_items_answered_correct,
       midpoint_1_block.score_value AS midpoint_1_score_value,
       midpoint_2_block.activity_name AS midpoint_2_activity_name,
       midpoint_2_block.date_created AS midpoint_2_date_created,
       midpoint_2_block.total_items AS midpoint_2_total_items,
       midpoint_2_block.total_scored_items AS midpoint_2_total_scored_items,
       midpoint_2_block.total_scored_items_answered AS midpoint_2_total_scored_items_answered,
       midpoint_2_block.total_scored_items_answered_correct AS midpoint_2_total_scored_items_answered_correct,
       midpoint_2_block.score_value AS midpoint_2_score_value,
       final_block.activity_name AS final_activity_name,
       final_block.date_created AS final_date_created,
       final_block.total_items AS final_total_items,
       final_block.total_scored_items AS final_total_scored_items,
       final_block.total_scored_items_answered AS final_total_scored_items_answered,
       final_block.total_scored_items_answered_correct AS final_total_scored_items_answered_correct,
       final_block.score_value AS final_score_value
FROM score_blocks
