-- The symbols of each venue and snapshot.
WITH sound AS MATERIALIZED (
    SELECT * FROM catalogue_pages
    WHERE page_id IN (SELECT page_id FROM page_validation WHERE kind = 'catalogue' AND status = 'ok')
), listed AS (
    SELECT venue, snapshot_day, unnest(json_keys(body)) AS symbol FROM sound WHERE venue = 'anchor'
    UNION
    SELECT venue, snapshot_day, item ->> 'instrument_id'
    FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS item FROM sound WHERE venue = 'target')
    WHERE json_type(item, 'instrument_id') = 'VARCHAR'
)
SELECT *, replace(symbol, CASE venue WHEN 'anchor' THEN '/' ELSE '-' END, '') AS key_name FROM listed
