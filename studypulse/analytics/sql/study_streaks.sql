WITH days AS (
    SELECT DISTINCT person_id, CAST(date_completed AS DATE) AS day
    FROM activities a JOIN enrollments USING (enrollment_id)
    WHERE a.status = 'completed' AND person_id IS NOT NULL AND date_completed IS NOT NULL
), starts AS (
    SELECT d.* FROM days d ANTI JOIN days p ON p.person_id = d.person_id AND p.day = d.day - 1
), streaks AS (
    SELECT s.person_id, s.day AS first_day, count(*) AS length,
           s.day - lag(max(d.day)) OVER (PARTITION BY s.person_id ORDER BY s.day) - 1 AS days_off
    FROM days d ASOF JOIN starts s ON s.person_id = d.person_id AND s.day <= d.day
    GROUP BY s.person_id, s.day
)
SELECT person_id, CAST(sum(length) AS BIGINT) AS n_days, count(*) AS n_streaks, max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS longest_start, coalesce(max(days_off), 0) AS longest_break
FROM streaks
GROUP BY person_id
