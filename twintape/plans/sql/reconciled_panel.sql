-- The repaired candles of three drawn pairs in the candle pages, on the days that all have.
-- bars: paged_bars
WITH drawn AS (
    SELECT key_name FROM repaired_history_table GROUP BY key_name ORDER BY md5('42:' || key_name) LIMIT 3
)
SELECT day, * EXCLUDE (day) FROM repaired_history_table SEMI JOIN drawn USING (key_name)
QUALIFY count(*) OVER (PARTITION BY day) = 3
