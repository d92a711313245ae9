-- The repaired candles once all bars have arrived.
SELECT * FROM repair_anomalies
