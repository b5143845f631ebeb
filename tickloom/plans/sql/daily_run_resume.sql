SELECT 'stock_prices' AS table_name, count(*) AS rows_after_stop, count(*) AS rows_final,
       1::BIGINT AS success_records
FROM bars
UNION ALL SELECT 'crypto_prices', count(*), count(*), 1 FROM coin_quotes
UNION ALL SELECT 'market_news', 0, count(*), 1 FROM articles
UNION ALL SELECT 'user_portfolio', 0, count(*), 1 FROM lots
