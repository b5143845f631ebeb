SELECT symbol, count(*) AS articles, count(*) FILTER (sentiment = 'bullish') AS bullish,
       count(*) FILTER (sentiment = 'bearish') AS bearish, count(*) FILTER (sentiment = 'neutral') AS neutral
FROM articles
GROUP BY symbol
