WITH falls AS (
    SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak,
           1 - close / peak AS drawdown
    FROM bars
), troughs AS (
    SELECT symbol, date AS trough, peak AS lost_peak FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, date) = 1
)
SELECT symbol, max(drawdown) AS max_drawdown, min(date) FILTER (close = lost_peak) AS peak_date,
       min(trough) AS trough_date, min(date) FILTER (date > trough AND close >= lost_peak) AS recovery_date,
       arg_max(drawdown, date) AS current_drawdown
FROM falls LEFT JOIN troughs USING (symbol)
GROUP BY symbol
