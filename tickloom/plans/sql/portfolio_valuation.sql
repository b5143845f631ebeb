WITH latest AS (
    SELECT asset_type, symbol, arg_max(price, day) AS latest_price, max(day) AS price_date
    FROM daily_prices
    GROUP BY ALL
)
SELECT id, user_id, symbol, asset_type, cost::DOUBLE AS cost_basis, latest_price, price_date,
       quantity * latest_price AS market_value, quantity * (latest_price - purchase_price) AS unrealized_gain
FROM lots LEFT JOIN latest USING (asset_type, symbol)
