SELECT user_id, count(*) AS total_holdings, sum(cost)::DOUBLE AS total_cost_basis,
       avg(holding_days) AS avg_holding_days
FROM lots
GROUP BY user_id
