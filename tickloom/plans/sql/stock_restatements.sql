WITH versions AS (
    SELECT *, row_number() OVER history AS version, close <> lag(close) OVER history AS changed
    FROM bar_versions
    WINDOW history AS (PARTITION BY symbol, date ORDER BY extraction_timestamp, bar_id)
)
SELECT symbol, date, count(*) AS versions, count(DISTINCT close) AS distinct_closes,
       arg_min(close, version) AS first_close, arg_max(close, version) AS latest_close,
       (latest_close - first_close) / first_close * 100 AS change_pct,
       max(extraction_timestamp) FILTER (changed) AS last_changed_at
FROM versions
GROUP BY symbol, date
HAVING distinct_closes > 1
