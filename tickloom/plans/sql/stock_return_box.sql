WITH shown AS (
    SELECT symbol, daily_return FROM price_rows WHERE date >= DATE '2020-01-01' AND daily_return IS NOT NULL
), boxes AS (
    SELECT symbol, quantile_cont(daily_return, 0.25) AS q1, quantile_cont(daily_return, 0.5) AS median,
           quantile_cont(daily_return, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-12 AS reach
    FROM shown
    GROUP BY symbol
), placed AS (
    SELECT *, daily_return BETWEEN q1 - reach AND q3 + reach AS inside FROM shown JOIN boxes USING (symbol)
)
SELECT symbol, count(*) AS return_count, q1, median, q3, min(daily_return) FILTER (inside) AS whisker_low,
       max(daily_return) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM placed
GROUP BY symbol, q1, median, q3
