-- uses: student_report
SELECT product_code, count(*) AS n_students, count(gain) AS n_gains, avg(gain) AS mean_gain,
       median(gain) AS median_gain, stddev_samp(gain) AS stddev_gain,
       CASE WHEN count(DISTINCT gain) > 1 AND count(DISTINCT videos) FILTER (gain IS NOT NULL) > 1
            THEN corr(gain, videos) END AS video_correlation
FROM (
    SELECT tut_product_codes[1] AS product_code, coalesce(n_videos, 0) AS videos,
           CASE WHEN final_block.score_value BETWEEN 120 AND 180 AND diagnostics_block.score_value BETWEEN 120 AND 180
                THEN final_block.score_value - diagnostics_block.score_value END AS gain
    FROM student_report
    WHERE tut_product_codes IS NOT NULL
)
GROUP BY product_code
