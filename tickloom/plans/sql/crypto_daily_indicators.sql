WITH days AS (
    SELECT crypto_id, day, first(price_usd ORDER BY timestamp, quote_id) AS open, max(price_usd) AS high,
           min(price_usd) AS low, last(price_usd ORDER BY timestamp, quote_id) AS close, count(*) AS quote_count
    FROM market_quotes
    GROUP BY crypto_id, day
)
SELECT crypto_id, day, open, high, low, close, quote_count, daily_return,
       avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
       avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
       stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility_30d
FROM (SELECT *, close / lag(close) OVER (PARTITION BY crypto_id ORDER BY day) - 1 AS daily_return FROM days)
WINDOW series AS (PARTITION BY crypto_id ORDER BY day)
