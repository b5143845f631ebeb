SELECT symbol, count(date) AS bars_loaded, min(date) AS first_date, max(date) AS last_date,
       (SELECT count(*) FROM articles WHERE articles.symbol = listed_stocks.symbol) AS articles_loaded
FROM listed_stocks LEFT JOIN bars USING (symbol)
GROUP BY symbol
