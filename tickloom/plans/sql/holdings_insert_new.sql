SELECT id, user_id, symbol, quantity, purchase_price, purchase_date, asset_type,
       NOT coalesce(created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00', false) AS inserted
FROM user_holdings
WINDOW lot AS (PARTITION BY user_id, symbol, quantity, purchase_price, purchase_date, asset_type)
QUALIFY NOT inserted OR (bool_and(inserted) OVER lot AND id = min(id) OVER lot)
