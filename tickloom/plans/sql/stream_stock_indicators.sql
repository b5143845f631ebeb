SELECT symbol, date, close, daily_return,
       avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
       avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
       stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility_30d
FROM (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return FROM bars)
WINDOW series AS (PARTITION BY symbol ORDER BY date)
