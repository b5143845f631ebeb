WITH checked AS (
    SELECT *, CASE WHEN symbol IS NULL OR date IS NULL THEN 'missing_key'
                   WHEN close IS NULL OR NOT isfinite(close) THEN 'missing_close'
                   WHEN close <= 0 THEN 'bad_close'
                   WHEN volume < 0 THEN 'bad_volume'
                   WHEN bar_id IN (SELECT bar_id FROM bars) THEN 'kept'
                   ELSE 'duplicate' END AS fate
    FROM stock_bars
)
SELECT symbol, count(*) AS rows_in,
       count(*) FILTER (fate = 'missing_key') AS missing_key,
       count(*) FILTER (fate = 'missing_close') AS missing_close,
       count(*) FILTER (fate = 'bad_close') AS bad_close,
       count(*) FILTER (fate = 'bad_volume') AS bad_volume,
       count(*) FILTER (fate = 'duplicate') AS duplicate,
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'kept' AND volume IS NULL) AS volume_filled,
       kept / rows_in AS kept_share
FROM checked
GROUP BY symbol
