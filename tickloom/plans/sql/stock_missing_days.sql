WITH steps AS (
    SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS earlier, date AS later FROM bars
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT date FROM bars) ON date > earlier AND date < later
GROUP BY symbol, later
