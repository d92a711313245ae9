-- The fewest trades from each asset to its venue's main quote asset.
WITH RECURSIVE markets AS (
    SELECT venue, parts[1] AS base, parts[2] AS quote
    FROM (
        SELECT *, string_split(symbol, CASE venue WHEN 'anchor' THEN '/' ELSE '-' END) AS parts
        FROM current_symbols
    ) WHERE len(parts) = 2 AND base <> '' AND quote <> ''
), links AS (
    SELECT venue, base AS asset, quote AS via FROM markets UNION SELECT venue, quote, base FROM markets
), hubs AS (
    SELECT venue, quote AS hub FROM markets GROUP BY venue, quote
    QUALIFY row_number() OVER (PARTITION BY venue ORDER BY count(*) DESC, quote) = 1
), routes (venue, asset, hops, next_asset) USING KEY (venue, asset) AS (
    SELECT venue, hub, 0, NULL::VARCHAR FROM hubs
    UNION ALL
    SELECT l.venue, l.asset, min(r.hops) + 1, min(l.via)
    FROM links l JOIN routes r ON r.venue = l.venue AND r.asset = l.via
    ANTI JOIN recurring.routes seen ON seen.venue = l.venue AND seen.asset = l.asset
    GROUP BY l.venue, l.asset
)
SELECT venue, asset, hub, hops, next_asset
FROM (SELECT DISTINCT venue, asset FROM links) JOIN hubs USING (venue) LEFT JOIN routes USING (venue, asset)
