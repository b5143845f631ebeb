SELECT user_id, asset_type, count(*) AS lots, sum(cost)::DOUBLE AS cost_basis,
       sum(cost)::DOUBLE / nullif(sum(sum(cost)) OVER (PARTITION BY user_id), 0)::DOUBLE AS share
FROM lots
GROUP BY user_id, asset_type
