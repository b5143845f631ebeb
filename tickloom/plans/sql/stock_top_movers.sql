WITH moves AS (
    SELECT *, (close - open) / open * 100 AS change, if(change > 0, 'gainer', 'loser') AS side
    FROM bars
    WHERE open > 0 AND change <> 0
)
SELECT date, side, row_number() OVER (PARTITION BY date, side ORDER BY abs(change) DESC, symbol)::INTEGER AS place,
       symbol, close, change AS price_change_pct
FROM moves
QUALIFY place <= 10
