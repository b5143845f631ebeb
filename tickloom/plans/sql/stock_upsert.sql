SELECT symbol, date, bar_id, open, high, low, close, volume, extraction_timestamp FROM newest_bars
