WITH candidates AS (
    SELECT day, title, unnest(['earnings', 'merger', 'acquisition', 'revenue', 'profit', 'loss', 'growth',
                               'decline', 'bullish', 'bearish']) AS keyword
    FROM articles
), days AS (
    SELECT day, keyword, count(*) FILTER (contains(lower(title), keyword)) AS matches, count(*) AS articles
    FROM candidates
    GROUP BY ALL
)
SELECT *, matches / articles AS share,
       sum(matches) OVER (PARTITION BY keyword ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS matches_7d
FROM days
