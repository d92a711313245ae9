-- The snapshot once all trades have arrived.
SELECT * EXCLUDE (recency) FROM latest_trades
