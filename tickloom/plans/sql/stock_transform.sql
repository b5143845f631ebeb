SELECT date, symbol, open, high, low, close, volume, daily_return, high - low AS price_range,
       close - open AS price_change, price_change_pct, ma_7, ma_30, volatility_30d, extraction_timestamp,
       TIMESTAMPTZ '2024-07-01 06:00:00+00' AS transformed_at
FROM price_rows
