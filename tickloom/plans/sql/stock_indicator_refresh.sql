WITH first_build AS (
    SELECT DISTINCT symbol, date, true AS known
    FROM bar_versions
    WHERE extraction_timestamp < TIMESTAMPTZ '2024-06-24 00:00:00+00'
), current_bars AS (
    SELECT * FROM newest_bars LEFT JOIN first_build USING (symbol, date)
)
SELECT symbol, date, close, daily_return,
       avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
       avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
       stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility_30d,
       known IS NULL AS is_new
FROM (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return FROM current_bars)
WINDOW series AS (PARTITION BY symbol ORDER BY date)
