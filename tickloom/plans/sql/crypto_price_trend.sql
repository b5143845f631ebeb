SELECT crypto_id, row_number() OVER (PARTITION BY crypto_id ORDER BY timestamp, quote_id)::INTEGER AS point_number,
       timestamp, price_usd
FROM shown_quotes
