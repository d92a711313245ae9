-- One candle per pair and day from the usable venues.
WITH usable AS (
    SELECT * FROM (
        SELECT key_name, day, COLUMNS('^(.*)_anchor$') AS '\1' FROM repair_anomalies
        UNION ALL SELECT key_name, day, COLUMNS('^(.*)_target$') FROM repair_anomalies
    ) WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume > 0
)
SELECT key_name, day, sum(open * volume) / sum(volume) AS open, max(high) AS high, min(low) AS low,
    sum(close * volume) / sum(volume) AS close, coalesce(sum(volume), 0) AS volume,
    count(volume)::INTEGER AS venues_used
FROM repair_anomalies LEFT JOIN usable USING (key_name, day) GROUP BY key_name, day
