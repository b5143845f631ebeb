WITH scopes AS (
    SELECT 'all' AS scope, count(*) AS n, count(*) FILTER (has_bullish) AS up, count(*) FILTER (has_bearish) AS down
    FROM listed_articles
    UNION ALL
    SELECT 'latest_20', count(*), count(*) FILTER (has_bullish), count(*) FILTER (has_bearish)
    FROM listed_articles WHERE place <= 20
)
SELECT scope, unnest(['Bullish', 'Bearish', 'Neutral']) AS sentiment,
       unnest([up, down, n - up - down]) AS article_count
FROM scopes
