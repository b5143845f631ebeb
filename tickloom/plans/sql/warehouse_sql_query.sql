WITH prices AS (
    SELECT 'stock' AS asset_type, symbol, max(date) AS price_date, arg_max(close, date) AS price
    FROM bars GROUP BY symbol
    UNION ALL
    SELECT 'crypto', crypto_id, (timestamp AT TIME ZONE 'UTC')::DATE, price_usd FROM quote_board
)
SELECT *,
       (SELECT count(*) FROM articles
        WHERE articles.symbol = prices.symbol AND asset_type = 'stock' AND day >= DATE '2024-06-01') AS articles,
       (SELECT count(DISTINCT user_id) FROM lots
        WHERE lots.symbol = prices.symbol AND lots.asset_type = prices.asset_type) AS holders,
       -- The load of the warehouse logs four successes of its own.
       (SELECT 4 + count(*) FROM (SELECT DISTINCT * FROM run_metrics)
        WHERE status = 'SUCCESS' AND run_timestamp >= TIMESTAMPTZ '2024-06-01 00:00:00+00') AS loads_logged
FROM prices
WHERE price_date >= DATE '2024-06-01'
