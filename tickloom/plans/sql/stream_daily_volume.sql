SELECT date, sum(volume)::BIGINT AS total_volume, count(*) AS symbols,
       first(symbol ORDER BY volume DESC, symbol) AS top_symbol, max(volume) AS top_volume
FROM bars
GROUP BY date
