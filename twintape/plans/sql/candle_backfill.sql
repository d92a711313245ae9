-- What paging through each recorded history lands, and why it stops.
WITH requests AS (
    SELECT p.venue, symbol, page_no, arg_min(records, page_id) FILTER (records IS NOT NULL) AS bars
    FROM candle_pages p JOIN page_validation USING (page_id)
    WHERE kind = 'candle' AND p.venue IN ('anchor', 'target') GROUP BY ALL
), wanted AS (
    SELECT venue, symbol, unnest(range(greatest(max(page_no), 0) + 2)) AS page_no
    FROM requests GROUP BY venue, symbol
), stops AS (
    SELECT venue, symbol, w.page_no AS stop_page,
        CASE WHEN r.page_no IS NULL THEN 'no_page' WHEN bars IS NULL THEN 'failed' ELSE 'short_page' END
            AS stop_reason
    FROM wanted w LEFT JOIN requests r USING (venue, symbol, page_no)
    WHERE coalesce(bars, 0) < CASE venue WHEN 'anchor' THEN 500 ELSE 200 END
    QUALIFY row_number() OVER (PARTITION BY venue, symbol ORDER BY w.page_no) = 1
)
SELECT venue, symbol, count(bars) FILTER (page_no BETWEEN 0 AND stop_page) AS pages_landed,
    coalesce(sum(bars) FILTER (page_no BETWEEN 0 AND stop_page), 0)::BIGINT AS bars_landed,
    stop_reason, count(bars) FILTER (page_no > stop_page) AS pages_beyond
FROM stops JOIN requests USING (venue, symbol) GROUP BY venue, symbol, stop_reason
