-- The daily candles once all bars have arrived.
SELECT * FROM session_daily_candles WHERE bars > 0
