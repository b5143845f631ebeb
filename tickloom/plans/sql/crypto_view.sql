SELECT place, timestamp, crypto_id, price_usd, market_cap, volume_24h, change_24h FROM shown_quotes
