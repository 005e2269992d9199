-- uses: current_attempts
SELECT activity_name, count(*) AS n_attempts, count(*) FILTER (status = 'completed') / count(*) AS completion_rate,
       count(*) FILTER (graded) AS n_graded,
       sum(total_scored_items_answered_correct) FILTER (graded) / sum(total_scored_items_answered) FILTER (graded)
           AS accuracy,
       median(total_scored_items_time_elapsed / total_scored_items_answered)
           FILTER (graded AND total_scored_items_time_elapsed >= 0) AS median_seconds_per_item
FROM (
    SELECT *, status = 'completed' AND total_scored_items_answered > 0
              AND total_scored_items_answered_correct BETWEEN 0 AND total_scored_items_answered AS graded
    FROM current_attempts
)
WHERE activity_name IS NOT NULL
GROUP BY activity_name
