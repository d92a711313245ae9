-- The anchor's bars as gap-filled daily candles on the 16:00 UTC session clock.
WITH sessions AS (
    SELECT key_name, (ts - INTERVAL 16 HOUR)::DATE AS day,
        arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
        sum(volume) AS volume, count(*) AS bars
    FROM bars WHERE venue = 'anchor' GROUP BY ALL
), calendar AS (
    SELECT key_name, min(day) + unnest(range(max(day) - min(day) + 1))::INTEGER AS day
    FROM sessions GROUP BY key_name
)
SELECT * REPLACE (coalesce(volume, 0) AS volume, coalesce(bars, 0) AS bars)
FROM calendar LEFT JOIN sessions USING (key_name, day)
