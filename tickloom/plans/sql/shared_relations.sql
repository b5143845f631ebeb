-- The relations that the other statements in this folder build on.
WITH finite_bars AS (
    SELECT bar_id, symbol, date, if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low, close, coalesce(volume, 0) AS volume, extraction_timestamp
    FROM stock_bars
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(close)
), bar_versions AS (
    SELECT * FROM finite_bars WHERE close > 0 AND volume >= 0
), bars AS (
    SELECT * FROM bar_versions QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id) = 1
), newest_bars AS (
    SELECT * FROM bar_versions
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY extraction_timestamp DESC, bar_id DESC) = 1
), returns AS (
    SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return
    FROM bars
), raw_returns AS (
    SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date, bar_id), 0) - 1 AS daily_return
    FROM finite_bars
), raw_indicators AS (
    SELECT *, (close - open) / nullif(open, 0) * 100 AS price_change_pct,
           avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
           avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
           stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS volatility_30d
    FROM raw_returns
    WINDOW series AS (PARTITION BY symbol ORDER BY date, bar_id)
), price_rows AS (
    SELECT * FROM raw_indicators WHERE close > 0 AND volume >= 0
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id) = 1
), priced_quotes AS (
    SELECT quote_id, timestamp, crypto_id, price_usd,
           if(isfinite(market_cap), market_cap, NULL) AS market_cap,
           if(isfinite(volume_24h), volume_24h, NULL) AS volume_24h,
           if(isfinite(change_24h), change_24h, NULL) AS change_24h,
           CASE WHEN price_usd <= 0 THEN NULL WHEN price_usd <= 100 THEN 'low'
                WHEN price_usd <= 1000 THEN 'medium' WHEN price_usd <= 10000 THEN 'high'
                ELSE 'very_high' END AS price_category
    FROM crypto_quotes
    WHERE isfinite(price_usd)
), coin_quotes AS (
    SELECT * FROM priced_quotes WHERE crypto_id IS NOT NULL
), market_quotes AS (
    SELECT DISTINCT quote_id, timestamp, crypto_id, price_usd, (timestamp AT TIME ZONE 'UTC')::DATE AS day
    FROM coin_quotes
    WHERE price_usd > 0
), quote_board AS (
    SELECT crypto_id, max(timestamp) AS timestamp, arg_min(price_usd, age) AS price_usd,
           arg_min(market_cap, age) AS market_cap, arg_min(volume_24h, age) AS volume_24h,
           arg_min(change_24h, age) AS change_24h
    FROM (SELECT *, row_number() OVER (ORDER BY timestamp DESC, quote_id DESC) AS age FROM coin_quotes)
    GROUP BY crypto_id
), daily_prices AS (
    SELECT 'stock' AS asset_type, symbol, date AS day, close AS price FROM bars
    UNION ALL
    SELECT 'crypto', crypto_id, day, last(price_usd ORDER BY timestamp, quote_id) FROM market_quotes GROUP BY ALL
), listed_stocks AS (
    SELECT DISTINCT symbol FROM watchlist WHERE asset_type = 'stock'
), shown_quotes AS (
    SELECT row_number() OVER (ORDER BY timestamp DESC, quote_id DESC)::INTEGER AS place, *
    FROM coin_quotes
    WHERE crypto_id IN (SELECT symbol FROM watchlist WHERE asset_type = 'crypto')
    QUALIFY place <= 100
), trimmed_headlines AS (
    SELECT * REPLACE (regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS title)
    FROM headlines
), sightings AS (
    SELECT *, (scraped_at AT TIME ZONE 'UTC')::DATE AS day,
           contains(lower(title), 'bullish') AS has_bullish, contains(lower(title), 'bearish') AS has_bearish,
           CASE WHEN has_bullish THEN 'bullish' WHEN has_bearish THEN 'bearish' ELSE 'neutral' END AS sentiment
    FROM trimmed_headlines
    WHERE symbol IS NOT NULL AND title IS NOT NULL
), articles AS (
    SELECT * FROM sightings QUALIFY row_number() OVER (PARTITION BY symbol, title ORDER BY headline_id) = 1
), listed_articles AS (
    SELECT row_number() OVER (ORDER BY scraped_at DESC, headline_id DESC)::INTEGER AS place, *
    FROM articles SEMI JOIN listed_stocks USING (symbol)
), lots AS (
    SELECT *, quantity::DECIMAL(19, 8) * purchase_price AS cost, DATE '2024-07-01' - purchase_date AS holding_days
    FROM user_holdings
    WHERE user_id IS NOT NULL AND symbol IS NOT NULL AND quantity IS NOT NULL AND purchase_price IS NOT NULL
), trades AS (
    SELECT *, upper(trim(transaction_type, ' ')) AS side
    FROM user_transactions
    WHERE user_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0 AND side IN ('BUY', 'SELL')
)
