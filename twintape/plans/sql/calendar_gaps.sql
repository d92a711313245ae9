-- The runs of days that each venue lacks inside a pair's history.
WITH held AS (
    SELECT 'anchor' AS venue, key_name, day FROM session_daily_candles WHERE bars > 0
    UNION ALL
    SELECT 'target', key_name, ts::DATE FROM target_daily_candles WHERE ts = ts::DATE
), gaps AS (
    SELECT venue, key_name, day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY venue, key_name ORDER BY day) - 1 AS gap_end
    FROM held QUALIFY gap_start <= gap_end
)
SELECT g.*, gap_end - gap_start + 1 AS days_missing, count(h.day) AS days_on_other_venue
FROM gaps g
LEFT JOIN held h ON h.key_name = g.key_name AND h.venue <> g.venue AND h.day BETWEEN gap_start AND gap_end
GROUP BY ALL
