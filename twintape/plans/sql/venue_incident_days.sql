-- The live pairs that were flagged or missing on each day.
WITH shared AS (
    SELECT key_name, day, bool_or(flagged) AS flagged FROM deviation_zscores GROUP BY ALL
), spans AS (
    SELECT key_name, min(day) AS first_day, max(day) AS last_day FROM shared GROUP BY key_name
)
SELECT day, count(*) AS live_pairs, count(*) FILTER (flagged) AS flagged_pairs,
    count(*) FILTER (bars = 0) AS anchor_missing, count(*) FILTER (flagged IS NULL) AS target_missing,
    count(*) FILTER (flagged IS NOT false OR bars = 0) / count(*) AS affected_share
FROM session_daily_candles JOIN spans USING (key_name) LEFT JOIN shared USING (key_name, day)
WHERE day BETWEEN first_day AND last_day GROUP BY day
