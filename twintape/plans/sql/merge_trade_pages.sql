-- What adding the unseen paged trades to the archived ones does to each venue and pair.
WITH pooled AS (
    SELECT venue, key_name, trade_id, s.ts AS stored_ts, p.ts AS paged_ts
    FROM trade_tape s FULL JOIN scan_trade_pages p USING (venue, key_name, trade_id)
)
SELECT venue, key_name, count(stored_ts) AS trades_before, count(*) FILTER (stored_ts IS NULL) AS inserted,
    count(paged_ts) FILTER (stored_ts IS NOT NULL) AS already_stored, count(*) AS trades_after,
    max(trade_id) AS last_trade_id, max(coalesce(stored_ts, paged_ts)) AS last_ts
FROM pooled GROUP BY venue, key_name
