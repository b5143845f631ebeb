WITH ranges (date_range, since) AS (
    VALUES ('Last 7 Days', DATE '2024-06-24'), ('Last 30 Days', DATE '2024-06-01'),
           ('Last 90 Days', DATE '2024-04-02'), ('All Time', DATE '2020-01-01')
), per_symbol AS (
    SELECT date_range, symbol, avg((close - open) / nullif(open, 0) * 100) AS change, sum(volume) AS volume,
           count(date) AS points
    FROM ranges LEFT JOIN (SELECT * FROM bars SEMI JOIN listed_stocks USING (symbol)) ON date >= since
    GROUP BY ALL
)
SELECT date_range, avg(change) AS avg_price_change_pct, coalesce(sum(volume), 0)::BIGINT AS total_volume,
       count(symbol) AS stocks_tracked, sum(points)::BIGINT AS data_points,
       format('{:.2f}B', round_even(total_volume / 1e7, 0) / 100) AS volume_text
FROM per_symbol
GROUP BY date_range
