SELECT symbol, day, count(*) AS articles, count(*) FILTER (sentiment = 'bullish') AS bullish,
       count(*) FILTER (sentiment = 'bearish') AS bearish, count(*) FILTER (sentiment = 'neutral') AS neutral
FROM (SELECT DISTINCT symbol, title, day, sentiment FROM sightings)
GROUP BY symbol, day
