SELECT asset_type, symbol,
       row_number() OVER (PARTITION BY asset_type ORDER BY min(entry_id))::INTEGER AS list_rank,
       asset_type = 'stock' AND list_rank <= 3 AS in_daily_news, max(day) AS last_price_date,
       (DATE '2024-07-01' - max(day))::INTEGER AS days_stale
FROM watchlist LEFT JOIN daily_prices USING (asset_type, symbol)
GROUP BY asset_type, symbol
