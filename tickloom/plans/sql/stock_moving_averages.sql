SELECT symbol, date, row_number() OVER series::INTEGER AS bar_number, close,
       avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
       avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
       avg(close) OVER (series ROWS 89 PRECEDING) AS ma_90,
       avg(close) OVER (series ROWS 199 PRECEDING) AS ma_200
FROM bars
WINDOW series AS (PARTITION BY symbol ORDER BY date)
