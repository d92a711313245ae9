-- The repaired candles of the unambiguous pairs in the candle pages.
-- bars: paged_bars
SELECT * FROM repair_anomalies WHERE key_name IN (SELECT key_name FROM unambiguous_pairs)
