-- The archived bars with the paged ones laid over them.
SELECT p.* EXCLUDE (page_id),
    CASE
        WHEN s.ts IS NULL THEN 'inserted'
        WHEN [p.open, p.high, p.low, p.close, p.volume]
            IS DISTINCT FROM [s.open, s.high, s.low, s.close, s.volume] THEN 'updated'
        ELSE 'kept'
    END AS change
FROM paged_bars p LEFT JOIN archived_bars s USING (venue, key_name, ts)
UNION ALL
SELECT *, 'kept' FROM archived_bars ANTI JOIN paged_bars USING (venue, key_name, ts)
