-- Each JSON record of the trade pages that are arrays of objects.
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM trade_pages)
SELECT page_id, venue, symbol, page_no, unnest(json_extract(doc, '$[*]')) AS item,
    unnest(range(json_array_length(doc)::BIGINT))::INTEGER AS record_no
FROM parsed WHERE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
