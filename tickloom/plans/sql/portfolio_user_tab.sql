WITH own AS (
    SELECT *, sum(cost) OVER () AS total FROM lots WHERE user_id = (SELECT min(user_id) FROM lots)
), in_cents AS (
    SELECT DISTINCT amount, floor(amount * 100)::HUGEINT AS whole, amount * 100 - whole AS rest,
           whole + (rest > 0.5 OR (rest = 0.5 AND whole % 2 <> 0))::INTEGER AS cents
    FROM (SELECT unnest([purchase_price, cost, total]::DECIMAL(38, 10)[]) AS amount FROM own)
), money AS (
    SELECT amount, format('${}{:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100) AS text
    FROM in_cents
)
SELECT id, user_id, row_number() OVER (ORDER BY cost DESC, id)::INTEGER AS place, symbol, asset_type,
       quantity::DOUBLE AS quantity,
       (SELECT text FROM money WHERE amount = purchase_price) AS purchase_price_text,
       (SELECT text FROM money WHERE amount = cost) AS cost_basis_text,
       purchase_date, holding_days,
       sum(cost) OVER (PARTITION BY symbol)::DOUBLE / nullif(total, 0)::DOUBLE AS symbol_share,
       sum(cost) OVER (PARTITION BY asset_type)::DOUBLE / nullif(total, 0)::DOUBLE AS asset_type_share,
       count(*) OVER () AS total_holdings,
       (SELECT text FROM money WHERE amount = total) AS total_cost_text,
       round_even(avg(holding_days) OVER (), 0)::BIGINT || ' days' AS avg_holding_text
FROM own
