SELECT 'stock' AS asset_type, bar_id AS source_id, symbol, date::TIMESTAMP AT TIME ZONE 'UTC' AS observed_at,
       close AS price, open, high, low, volume
FROM bars
UNION ALL BY NAME
SELECT DISTINCT 'crypto' AS asset_type, quote_id AS source_id, crypto_id AS symbol, timestamp AS observed_at,
       price_usd AS price, market_cap, volume_24h, change_24h
FROM coin_quotes
