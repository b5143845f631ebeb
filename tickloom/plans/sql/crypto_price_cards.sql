WITH latest AS (
    SELECT crypto_id, arg_min(price_usd, place) AS price_usd, arg_min(change_24h, place) AS change_24h
    FROM shown_quotes
    GROUP BY crypto_id
)
SELECT crypto_id, upper(crypto_id) AS label, price_usd, change_24h,
       format('${:,.2f}', price_usd) AS price_text, format('{:.2f}%', change_24h) AS change_text,
       if(change_24h >= 0, 'normal', 'inverse') AS delta_color
FROM latest
