-- Each asset's daily value in the main quote asset.
WITH RECURSIVE links AS (
    SELECT day, base, quote, close FROM session_daily_candles JOIN shared_markets USING (key_name)
    WHERE close > 0
), main AS (
    SELECT quote FROM shared_markets GROUP BY quote ORDER BY count(*) DESC, quote LIMIT 1
), routes (asset, day, value, hops, via_asset) USING KEY (asset, day) AS (
    SELECT DISTINCT quote, day, 1::DOUBLE, 0, NULL::VARCHAR FROM links JOIN main USING (quote)
    UNION ALL
    SELECT l.base, l.day, arg_min(l.close * r.value, l.quote), min(r.hops) + 1, min(l.quote)
    FROM links l JOIN routes r ON r.day = l.day AND r.asset = l.quote
    ANTI JOIN recurring.routes seen ON seen.day = l.day AND seen.asset = l.base
    GROUP BY l.base, l.day
)
SELECT asset, day, (SELECT quote FROM main) AS unit, value, hops, via_asset FROM routes WHERE hops > 0
