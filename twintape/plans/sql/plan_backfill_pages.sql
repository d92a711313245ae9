-- The page windows that cover each request.
WITH spans AS (
    SELECT *, CASE venue WHEN 'anchor' THEN 2000 ELSE 4800 END AS span_hours
    FROM backfill_requests WHERE venue IN ('anchor', 'target') AND start_at < end_at
), numbered AS (
    SELECT *, unnest(range((epoch_us(end_at) - epoch_us(start_at) - 1) // (span_hours * 3600000000) + 1)) AS n
    FROM spans
)
SELECT request_id, n::INTEGER AS page_no, venue, symbol,
    CASE venue
        WHEN 'anchor' THEN start_at + to_hours(n * span_hours)
        ELSE greatest(start_at, end_at - to_hours((n + 1) * span_hours))
    END AS window_start,
    CASE venue
        WHEN 'anchor' THEN least(end_at, start_at + to_hours((n + 1) * span_hours))
        ELSE end_at - to_hours(n * span_hours)
    END AS window_end
FROM numbered
