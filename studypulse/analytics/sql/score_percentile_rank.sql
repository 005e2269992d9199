-- uses: scored_attempts
SELECT activity_name, student_id, score_value, count(*) OVER test AS n_takers,
       rank() OVER (test ORDER BY score_value DESC) AS score_rank,
       100 * (rank() OVER (test ORDER BY score_value) - 1 + count(*) OVER (PARTITION BY activity_name, score_value) / 2)
           / count(*) OVER test AS percentile
FROM scored_attempts
WHERE attempt_no = 1
WINDOW test AS (PARTITION BY activity_name)
