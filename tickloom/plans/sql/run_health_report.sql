WITH attempts AS (
    SELECT *, date_trunc('month', min(run_timestamp) OVER one_load AT TIME ZONE 'UTC')::DATE AS month,
           count(*) OVER one_load AS tries, count(*) FILTER (status = 'SUCCESS') OVER one_load AS successes
    FROM (SELECT DISTINCT * FROM run_metrics)
    WINDOW one_load AS (PARTITION BY run_id, table_name)
)
SELECT table_name, month, count(DISTINCT run_id) AS loads, count(*) AS attempts,
       count(DISTINCT run_id) FILTER (tries > 1) AS retried_loads,
       count(DISTINCT run_id) FILTER (successes = 0) AS failed_loads,
       coalesce(sum(records_loaded) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records_loaded,
       median(execution_time_seconds) FILTER (isfinite(execution_time_seconds)) AS median_seconds
FROM attempts
GROUP BY table_name, month
