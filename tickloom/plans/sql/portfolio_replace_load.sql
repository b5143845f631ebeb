SELECT id, user_id, symbol, quantity::DOUBLE AS quantity, purchase_price::DOUBLE AS purchase_price,
       purchase_date, asset_type, cost::DOUBLE AS cost_basis, holding_days, created_at,
       TIMESTAMPTZ '2024-07-01 06:00:00+00' AS extraction_timestamp, extraction_timestamp AS transformed_at
FROM lots
