-- Each close beside the price that two other pairs imply.
WITH closes AS (
    SELECT * FROM (
        SELECT key_name, base, quote, day, unnest(['anchor', 'target']) AS venue,
            unnest([close_anchor, close_target]) AS close
        FROM align_venues JOIN shared_markets USING (key_name)
    ) WHERE close > 0 AND base <> quote
)
SELECT xa.venue, xa.key_name, xb.quote AS via_asset, xa.day, xa.close AS direct_close,
    xb.close * ba.close AS implied_close,
    2 * abs(direct_close - implied_close) / (direct_close + implied_close) AS dev
FROM closes xa
JOIN closes xb ON xb.venue = xa.venue AND xb.day = xa.day AND xb.base = xa.base
JOIN closes ba ON ba.venue = xa.venue AND ba.day = xa.day AND ba.base = xb.quote AND ba.quote = xa.quote
