WITH lot_days AS (
    SELECT *, DATE '2024-06-01' + unnest(range(31))::INTEGER AS day
    FROM user_holdings
    WHERE user_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0
)
SELECT user_id, held.day, count(*) AS lots, count(price) AS priced_lots,
       coalesce(sum(quantity * price), 0) AS market_value
FROM lot_days held ASOF LEFT JOIN daily_prices known
    ON held.asset_type = known.asset_type AND held.symbol = known.symbol AND held.day >= known.day
WHERE purchase_date <= held.day
GROUP BY ALL
