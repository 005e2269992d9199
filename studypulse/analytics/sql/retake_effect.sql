-- uses: scored_attempts
SELECT activity_name, count(*) AS n_students, avg(score_value) AS mean_first_score, count(best) AS n_retakers,
       count(*) FILTER (best > score_value) AS n_improved,
       avg(best - score_value) AS mean_gain, max(best - score_value) AS max_gain
FROM scored_attempts
LEFT JOIN (SELECT student_id, activity_name, max(score_value) AS best FROM scored_attempts
           WHERE attempt_no > 1 GROUP BY ALL) USING (student_id, activity_name)
WHERE attempt_no = 1
GROUP BY activity_name
