-- uses: scored_attempts
SELECT class_id,
       CAST(row_number() OVER (class ORDER BY score_value DESC, date_completed, student_id) AS INTEGER) AS place,
       class_code, student_id, score_value AS best_score,
       count(*) OVER class AS n_scored, avg(score_value) OVER class AS class_mean
FROM (
    SELECT * FROM scored_attempts JOIN enrollments USING (enrollment_id) JOIN classes USING (class_id)
    QUALIFY row_number() OVER (PARTITION BY class_id, student_id ORDER BY score_value DESC, date_completed) = 1
)
WINDOW class AS (PARTITION BY class_id)
QUALIFY place <= 3
