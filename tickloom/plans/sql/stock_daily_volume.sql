SELECT date, symbol, volume, sum(volume) OVER (PARTITION BY date)::BIGINT AS day_volume,
       volume / nullif(day_volume, 0) AS day_share
FROM bars
WHERE date >= DATE '2020-01-01'
