-- The table once all candle pages have arrived.
SELECT * FROM paged_bars
