WITH averages AS (
    SELECT symbol, date, close, avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
           avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30
    FROM bars
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
    QUALIFY row_number() OVER series >= 30
)
SELECT symbol, date, if(ma_7 > ma_30, 'up', 'down') AS direction, close, ma_7, ma_30
FROM averages
WHERE abs(ma_7 - ma_30) > 1e-9 * ma_30
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)
