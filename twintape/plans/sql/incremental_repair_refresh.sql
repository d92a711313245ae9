-- A full repair of the merged bars, marking the pairs that the pages touch.
-- bars: merge_candle_pages
SELECT *, key_name IN (SELECT key_name FROM paged_bars) AS refreshed FROM repair_anomalies
