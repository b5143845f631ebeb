SELECT * FROM quote_board
