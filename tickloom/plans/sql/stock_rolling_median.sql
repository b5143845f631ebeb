SELECT symbol, date, close, median(close) OVER recent AS median_30, mad(close) OVER recent AS mad_30
FROM bars
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 29 PRECEDING)
