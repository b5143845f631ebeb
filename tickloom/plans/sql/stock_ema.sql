SELECT symbol, date, close,
       list_reduce(closes, lambda average, latest: 2 / 8 * latest + (1 - 2 / 8) * average) AS ema_7,
       list_reduce(closes, lambda average, latest: 2 / 31 * latest + (1 - 2 / 31) * average) AS ema_30
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY date) AS closes FROM bars)
