-- The four-hour candles once all trades have arrived.
SELECT * EXCLUDE (vwap, buy_volume, sell_volume) FROM trades_to_candles
