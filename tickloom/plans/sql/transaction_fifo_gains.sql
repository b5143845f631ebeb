WITH stretches AS (
    SELECT *, sum(quantity) OVER (PARTITION BY user_id, symbol, side ORDER BY transaction_date, id) AS upto,
           upto - quantity AS since
    FROM trades
    WHERE price IS NOT NULL AND transaction_date IS NOT NULL
), matches AS (
    SELECT sale.*, purchase.price AS paid,
           if(paid IS NULL, 0, least(sale.upto, purchase.upto) - greatest(sale.since, purchase.since)) AS units
    FROM stretches sale LEFT JOIN stretches purchase
        ON purchase.side = 'BUY' AND sale.user_id = purchase.user_id AND sale.symbol = purchase.symbol
       AND purchase.since < sale.upto AND sale.since < purchase.upto
    WHERE sale.side = 'SELL'
)
SELECT id, user_id, symbol, quantity, sum(units)::DECIMAL(18, 8) AS matched_quantity,
       coalesce(sum(units * paid), 0)::DOUBLE AS cost_basis,
       coalesce(sum(units * (price - paid)), 0)::DOUBLE AS realized_gain
FROM matches
GROUP BY id, user_id, symbol, quantity
