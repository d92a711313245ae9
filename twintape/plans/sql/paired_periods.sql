-- Both venues' candles rolled up to gap-filled days, weeks and months.
WITH placed AS (
    SELECT *, date_trunc(width, ts)::DATE AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS width FROM align_venues_outer)
), calendar AS (
    SELECT key_name, width,
        unnest(generate_series(min(period_start), max(period_start), ('1 ' || width)::INTERVAL))::DATE
            AS period_start
    FROM placed GROUP BY key_name, width
)
SELECT key_name, width, period_start,
    arg_min(open_anchor, ts) AS open_anchor, max(high_anchor) AS high_anchor, min(low_anchor) AS low_anchor,
    arg_max(close_anchor, ts) AS close_anchor, coalesce(sum(volume_anchor), 0) AS volume_anchor,
    arg_min(open_target, ts) AS open_target, max(high_target) AS high_target, min(low_target) AS low_target,
    arg_max(close_target, ts) AS close_target, coalesce(sum(volume_target), 0) AS volume_target
FROM calendar LEFT JOIN placed USING (key_name, width, period_start) GROUP BY ALL
