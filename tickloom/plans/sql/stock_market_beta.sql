WITH paired AS (
    SELECT symbol, daily_return AS own, avg(daily_return) OVER (PARTITION BY date) AS market
    FROM returns
    WHERE daily_return IS NOT NULL
)
SELECT symbol, count(*) AS return_count,
       CASE WHEN stddev_samp(market) < 1e-12 THEN NULL WHEN stddev_samp(own) < 1e-12 THEN 0
            ELSE covar_samp(own, market) / var_samp(market) END AS beta,
       if(least(stddev_samp(market), stddev_samp(own)) < 1e-12, NULL, corr(own, market)) AS correlation
FROM paired
GROUP BY symbol
HAVING count(*) >= 30
