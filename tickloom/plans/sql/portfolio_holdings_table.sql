WITH in_cents AS (
    SELECT *, (purchase_price::DECIMAL(38, 2) * 100)::BIGINT AS price_cents, floor(cost * 100)::HUGEINT AS whole,
           cost * 100 - whole AS rest, whole + (rest > 0.5 OR (rest = 0.5 AND whole % 2 <> 0))::INTEGER AS cents
    FROM lots
)
SELECT id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY cost DESC, id)::INTEGER AS place,
       symbol, asset_type, quantity::DOUBLE AS quantity,
       format('${}{:,}.{:02d}', if(price_cents < 0, '-', ''), abs(price_cents) // 100, abs(price_cents) % 100)
           AS purchase_price_text,
       format('${}{:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100) AS cost_basis_text,
       purchase_date, holding_days
FROM in_cents
