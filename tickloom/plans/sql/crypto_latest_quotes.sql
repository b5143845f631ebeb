SELECT *, market_cap / nullif(sum(market_cap) OVER (), 0) AS market_cap_share FROM quote_board
