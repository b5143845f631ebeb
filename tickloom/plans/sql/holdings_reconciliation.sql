WITH held AS (
    SELECT user_id, symbol, sum(quantity) AS held
    FROM user_holdings
    WHERE user_id IS NOT NULL AND symbol IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
), traded AS (
    SELECT user_id, symbol, sum(if(side = 'BUY', quantity, -quantity)) AS traded FROM trades GROUP BY ALL
)
SELECT user_id, symbol, coalesce(held, 0) AS held_quantity, coalesce(traded, 0) AS traded_quantity,
       held_quantity - traded_quantity AS difference,
       CASE WHEN difference = 0 THEN 'matched' WHEN traded IS NULL THEN 'no_trades'
            WHEN held IS NULL THEN 'no_holdings' ELSE 'mismatch' END AS status
FROM held FULL JOIN traded USING (user_id, symbol)
