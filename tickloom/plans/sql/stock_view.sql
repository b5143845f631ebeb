SELECT date, symbol, close, volume, daily_return, ma_7, ma_30, price_change_pct
FROM price_rows SEMI JOIN listed_stocks USING (symbol)
WHERE date >= DATE '2024-04-02'
ORDER BY date DESC, symbol
