-- uses: routed_report
SELECT level, destination, product_code, start_year, count(*) AS n_students, count(final) AS n_with_final,
       avg(coalesce(n_videos, 0)) AS mean_videos, avg(best) FILTER (best BETWEEN 120 AND 180) AS mean_max_score
FROM (
    SELECT DISTINCT level, student_id, n_videos, final_block.score_value AS final, max_block.score_value AS best,
           CASE WHEN level >= 1 THEN destination END AS destination,
           CASE WHEN level >= 2 THEN tut_product_codes[1] END AS product_code,
           CASE WHEN level >= 3 THEN CAST(year(enroll_start_date) AS INTEGER) END AS start_year
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM routed_report)
)
GROUP BY ALL
