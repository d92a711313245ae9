-- How the anchor's trades fit its published bars.
SELECT t.key_name, b.ts AS bar_start, count(*) AS trades,
    count(*) FILTER (price > high) AS above_high, count(*) FILTER (price < low) AS below_low,
    sum(qty) AS traded_qty, CASE WHEN volume > 0 THEN sum(qty) / volume END AS volume_coverage
FROM trade_tape t ASOF JOIN bars b ON b.venue = t.venue AND b.key_name = t.key_name AND t.ts >= b.ts
WHERE t.venue = 'anchor' AND price > 0 AND qty > 0 AND t.ts < b.ts + INTERVAL 4 HOUR
GROUP BY t.key_name, b.ts, volume
