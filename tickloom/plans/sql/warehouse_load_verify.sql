WITH stored AS (
    SELECT 'stock_prices' AS table_name, date AS partition_day FROM bars
    UNION ALL SELECT 'crypto_prices', (timestamp AT TIME ZONE 'UTC')::DATE FROM coin_quotes
    UNION ALL SELECT 'market_news', day FROM articles
    UNION ALL SELECT 'user_portfolio', NULL FROM lots
)
SELECT table_name, partition_day, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS table_rows
FROM stored
GROUP BY table_name, partition_day
