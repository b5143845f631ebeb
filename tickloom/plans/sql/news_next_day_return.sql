WITH outcomes AS (
    SELECT articles.symbol, sentiment, if(date - day <= 7, daily_return, NULL) AS outcome
    FROM articles ASOF LEFT JOIN returns ON articles.symbol = returns.symbol AND day < date
)
SELECT symbol, sentiment, count(*) AS articles, count(outcome) AS with_return,
       count(*) FILTER (outcome > 0) AS rises, avg(outcome) AS mean_return
FROM outcomes
GROUP BY ALL
