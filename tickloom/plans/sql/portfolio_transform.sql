SELECT * REPLACE (quantity::DOUBLE AS quantity, purchase_price::DOUBLE AS purchase_price),
       quantity::DOUBLE * purchase_price::DOUBLE AS cost_basis, DATE '2024-07-01' - purchase_date AS holding_days,
       TIMESTAMPTZ '2024-07-01 06:00:00+00' AS transformed_at
FROM user_holdings
