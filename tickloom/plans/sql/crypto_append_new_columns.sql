SELECT quote_id, timestamp, crypto_id, price_usd, market_cap
FROM coin_quotes WHERE timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00'
UNION ALL BY NAME
SELECT * FROM coin_quotes WHERE timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
