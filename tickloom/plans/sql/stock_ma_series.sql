SELECT symbol, date, row_number() OVER (ORDER BY date)::INTEGER AS point_number, close, ma_7, ma_30
FROM price_rows
WHERE date >= DATE '2020-01-01'
  AND symbol = (SELECT arg_min(symbol, entry_id) FROM watchlist WHERE asset_type = 'stock')
