WITH checked AS (
    SELECT 'stock_prices' AS table_name, bar_id AS row_id,
           [if(date IS NOT NULL, NULL, 'date'),
            if(symbol IS NOT NULL, NULL, 'symbol'),
            if(isfinite(close), NULL, 'close')] AS missing
    FROM stock_bars
    UNION
    SELECT 'crypto_prices' AS table_name, quote_id AS row_id,
           [if(timestamp IS NOT NULL, NULL, 'timestamp'),
            if(crypto_id IS NOT NULL, NULL, 'crypto_id'),
            if(isfinite(price_usd), NULL, 'price_usd')] AS missing
    FROM crypto_quotes
    UNION
    SELECT 'market_news' AS table_name, headline_id AS row_id,
           [if(symbol IS NOT NULL, NULL, 'symbol'),
            if(title IS NOT NULL, NULL, 'title')] AS missing
    FROM headlines
    UNION
    SELECT 'user_portfolio' AS table_name, id AS row_id,
           [if(user_id IS NOT NULL, NULL, 'user_id'),
            if(symbol IS NOT NULL, NULL, 'symbol'),
            if(quantity IS NOT NULL, NULL, 'quantity'),
            if(purchase_price IS NOT NULL, NULL, 'purchase_price')] AS missing
    FROM user_holdings
)
SELECT table_name, row_id, array_to_string(missing, ',') AS missing_columns,
       list_count(missing)::INTEGER AS missing_count
FROM checked
WHERE missing_count > 0
