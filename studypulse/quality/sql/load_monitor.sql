WITH states AS (SELECT *, count(*) AS n_rows FROM activities GROUP BY ALL),
steps AS (
    SELECT *, row_number() OVER history AS state_no, lag(status) OVER history AS earlier_status,
           content IS NOT DISTINCT FROM lag(content) OVER history AS is_reload,
           min(loaded_at) FILTER (status = 'completed') OVER history AS first_completed
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (loaded_at, n_rows))) AS content FROM states)
    WINDOW history AS (PARTITION BY activity_id, history_db_id ORDER BY loaded_at)
)
SELECT CAST(loaded_at AS DATE) AS load_day, count(DISTINCT loaded_at) AS n_loads, sum(n_rows)::BIGINT AS n_rows,
       count(*) FILTER (state_no = 1) AS n_new_attempts,
       count(*) FILTER (earlier_status IN ('started', 'abandoned') AND status <> earlier_status
                        AND status IN ('started', 'abandoned', 'completed')) AS n_progressed,
       count(*) FILTER (NOT is_reload) - n_new_attempts - n_progressed
           - count(*) FILTER (earlier_status = 'completed' AND status IS DISTINCT FROM 'completed') AS n_corrections,
       count(*) FILTER (earlier_status = 'completed' AND status IS DISTINCT FROM 'completed') AS n_voided,
       (sum(n_rows) - count(*) FILTER (NOT is_reload))::BIGINT AS n_copies,
       count(*) FILTER (loaded_at = first_completed AND loaded_at > date_completed + INTERVAL 72 HOUR) AS n_late
FROM steps
GROUP BY load_day
