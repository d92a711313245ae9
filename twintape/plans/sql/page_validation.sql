-- The status and record count of every landed response.
WITH landed AS (
    SELECT 'catalogue' AS kind, page_id, venue, body FROM catalogue_pages
    UNION ALL SELECT 'candle', page_id, venue, body FROM candle_pages
    UNION ALL SELECT 'trade', page_id, venue, body FROM trade_pages
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        kind = 'catalogue' AND venue = 'anchor' AS keyed,
        CASE kind WHEN 'candle' THEN 'ARRAY' ELSE 'OBJECT' END AS element_type
    FROM landed
), judged AS (
    SELECT *,
        CASE WHEN keyed THEN json_type(doc, '$.*') ELSE json_type(doc, '$[*]') END AS types,
        CASE WHEN keyed THEN len(list_distinct(json_keys(doc))) ELSE len(types) END AS size,
        CASE
            WHEN venue NOT IN ('anchor', 'target') THEN 'unknown_venue'
            WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> CASE WHEN keyed THEN 'OBJECT' ELSE 'ARRAY' END THEN 'wrong_shape'
            WHEN NOT list_has_all([element_type], types) THEN 'wrong_shape'
            WHEN size = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM parsed
)
SELECT kind, page_id, venue, status, CASE WHEN status IN ('ok', 'empty') THEN size END AS records
FROM judged
