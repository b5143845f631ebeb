-- A replay delivers bars in the order of their ids, so the first seen is the one with the lowest.
SELECT symbol, date, bar_id, close, volume FROM bars
