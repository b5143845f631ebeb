WITH stakes AS (
    SELECT user_id, symbol, sum(cost)::DOUBLE AS cost_basis FROM lots WHERE asset_type = 'stock' GROUP BY ALL
)
SELECT user_id, symbol, cost_basis, count(*) AS articles, count(*) FILTER (sentiment = 'bullish') AS bullish,
       count(*) FILTER (sentiment = 'bearish') AS bearish,
       last(title ORDER BY scraped_at, headline_id) AS latest_title
FROM stakes JOIN articles USING (symbol)
WHERE day >= DATE '2024-06-24'
GROUP BY user_id, symbol, cost_basis
