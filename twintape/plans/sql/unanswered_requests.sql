-- The candle and trade requests without a sound response.
WITH attempts AS (
    SELECT 'candle' AS kind, page_id, symbol, page_no FROM candle_pages
    UNION ALL SELECT 'trade', page_id, symbol, page_no FROM trade_pages
)
SELECT kind, venue, symbol, page_no, count(*) AS attempts, max(page_id) AS last_page_id,
    arg_max(status, page_id) AS last_status
FROM attempts JOIN page_validation USING (kind, page_id)
GROUP BY ALL HAVING NOT bool_or(status IN ('ok', 'empty'))
