SELECT crypto_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       first(price_usd ORDER BY timestamp, quote_id) AS open, max(price_usd) AS high,
       min(price_usd) AS low, last(price_usd ORDER BY timestamp, quote_id) AS close, count(*) AS quote_count
FROM market_quotes
GROUP BY ALL
