SELECT crypto_id, arg_min(market_cap, place) AS market_cap, arg_min(volume_24h, place) AS volume_24h
FROM shown_quotes
GROUP BY crypto_id
