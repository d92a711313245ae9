-- Both venues' candles on every day that either has.
SELECT key_name, ts,
    a.open AS open_anchor, a.high AS high_anchor, a.low AS low_anchor, a.close AS close_anchor,
    a.volume AS volume_anchor,
    t.open AS open_target, t.high AS high_target, t.low AS low_target, t.close AS close_target,
    t.volume AS volume_target,
    CASE WHEN t.row_no IS NULL THEN 'anchor' WHEN a.day IS NULL THEN 'target' ELSE 'both' END AS found_in
FROM (SELECT *, day::TIMESTAMP AS ts FROM session_daily_candles) a
FULL JOIN target_daily_candles t USING (key_name, ts)
