-- The page windows that cover the union of each symbol's requests.
WITH valid AS (
    SELECT * FROM backfill_requests WHERE venue IN ('anchor', 'target') AND start_at < end_at
), beginnings AS (
    SELECT DISTINCT venue, symbol, start_at FROM valid r
    WHERE NOT EXISTS (
        SELECT 1 FROM valid o
        WHERE o.venue = r.venue AND o.symbol = r.symbol AND o.start_at < r.start_at AND o.end_at >= r.start_at
    )
), stretches AS (
    SELECT venue, symbol, b.start_at AS since, max(end_at) AS until, count(*) AS requests,
        CASE venue WHEN 'anchor' THEN 2000 ELSE 4800 END AS span_hours
    FROM valid r ASOF JOIN beginnings b USING (venue, symbol, start_at) GROUP BY venue, symbol, b.start_at
), numbered AS (
    SELECT *, unnest(range((epoch_us(until) - epoch_us(since) - 1) // (span_hours * 3600000000) + 1)) AS n
    FROM stretches
)
SELECT venue, symbol, since AS stretch_start, requests, n::INTEGER AS page_no,
    CASE venue
        WHEN 'anchor' THEN since + to_hours(n * span_hours)
        ELSE greatest(since, until - to_hours((n + 1) * span_hours))
    END AS window_start,
    CASE venue
        WHEN 'anchor' THEN least(until, since + to_hours((n + 1) * span_hours))
        ELSE until - to_hours(n * span_hours)
    END AS window_end
FROM numbered
