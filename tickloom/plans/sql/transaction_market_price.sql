WITH dated AS (
    SELECT *, (transaction_date AT TIME ZONE 'UTC')::DATE AS traded_on FROM user_transactions
), ticks AS (
    SELECT * FROM market_quotes QUALIFY quote_id = max(quote_id) OVER (PARTITION BY crypto_id, timestamp)
)
SELECT id, dated.symbol,
       CASE WHEN price_usd IS NOT NULL THEN 'quote' WHEN close IS NOT NULL THEN 'bar' END AS price_source,
       coalesce(day, date) AS price_date, coalesce(price_usd, close) AS market_price,
       price / market_price AS price_ratio
FROM dated
ASOF LEFT JOIN ticks ON dated.symbol = crypto_id AND transaction_date >= timestamp
ASOF LEFT JOIN bars ON dated.symbol = bars.symbol AND traded_on > date
