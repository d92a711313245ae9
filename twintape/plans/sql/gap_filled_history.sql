-- The repaired candles of both venues on every day, with holes filled from the other venue or the day before.
WITH calendar AS (
    SELECT key_name, min(day) + unnest(range(max(day) - min(day) + 1))::INTEGER AS day FROM repair_anomalies GROUP BY 1
), paired AS (
    SELECT key_name, day, [open_target, high_target, low_target, close_target, volume_target] AS target,
        CASE
            WHEN r.day IS NOT NULL THEN [open_anchor, high_anchor, low_anchor, close_anchor, volume_anchor]
            ELSE list_transform([open, high, low, close, volume], lambda x: round_even(x * 1e8, 0) / 1e8)
        END AS anchor
    FROM calendar LEFT JOIN repair_anomalies r USING (key_name, day) LEFT JOIN session_daily_candles USING (key_name, day)
), sides AS (
    SELECT *, len(list_filter(own[:4], lambda x: x > 0)) = 4 AS has_own,
        len(list_filter(other[:4], lambda x: x > 0)) = 4 AS has_other
    FROM (
        SELECT 'anchor' AS venue, key_name, day, anchor AS own, target AS other FROM paired
        UNION ALL SELECT 'target', key_name, day, target, anchor FROM paired
    )
), scaled AS (
    SELECT s.*, coalesce(b.own[4] / b.other[4], 1) AS ratio
    FROM sides s ASOF LEFT JOIN (SELECT * FROM sides WHERE has_own AND has_other) b
        ON s.venue = b.venue AND s.key_name = b.key_name AND s.day > b.day
), traded AS (
    SELECT *, CASE WHEN has_own THEN own WHEN has_other THEN list_transform(other, lambda x: x * ratio) END AS v
    FROM scaled
)
SELECT t.venue, t.key_name, t.day, coalesce(t.v[1], e.v[4]) AS open, coalesce(t.v[2], e.v[4]) AS high,
    coalesce(t.v[3], e.v[4]) AS low, coalesce(t.v[4], e.v[4]) AS close, if(t.has_own, t.own[5], 0) AS volume,
    CASE WHEN t.has_own THEN 'own' WHEN t.has_other THEN 'other_venue' WHEN e.day IS NULL THEN 'none' ELSE 'carried' END
        AS origin
FROM traded t ASOF LEFT JOIN (SELECT * FROM traded WHERE v IS NOT NULL) e
    ON t.venue = e.venue AND t.key_name = e.key_name AND t.day > e.day
