SELECT DISTINCT * FROM coin_quotes
