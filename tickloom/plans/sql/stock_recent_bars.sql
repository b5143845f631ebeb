SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date DESC)::INTEGER AS recency,
       close, volume
FROM bars
QUALIFY recency <= 100
