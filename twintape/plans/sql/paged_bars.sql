-- The newest copy of each bar in the candle pages.
WITH sound AS MATERIALIZED (
    SELECT * FROM candle_pages
    WHERE page_id IN (SELECT page_id FROM page_validation WHERE kind = 'candle' AND status = 'ok')
), items AS (
    SELECT * EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS item,
        unnest(range(json_array_length(body)::BIGINT)) AS record_no
    FROM sound
), typed AS (
    SELECT *, item ->> 0 AS stamp,
        CASE
            WHEN venue = 'anchor' AND regexp_full_match(stamp, '\d{1,15}')
                THEN make_timestamp_ms(try_cast(stamp AS BIGINT))
            WHEN venue = 'target' AND length(stamp) = 24 THEN try_strptime(stamp, '%Y-%m-%dT%H:%M:%S.%gZ')
        END AS start,
        list_transform(
            json_extract_string(item, '$[*]'),
            lambda x: CASE WHEN isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END
        ) AS v
    FROM items
)
SELECT venue, replace(symbol, CASE venue WHEN 'anchor' THEN '/' ELSE '-' END, '') AS key_name,
    CASE WHEN venue = 'target' AND hour(start) = 16 THEN start - INTERVAL 16 HOUR ELSE start END AS ts,
    v[2] AS open, v[3] AS high, v[4] AS low, v[5] AS close, v[6] AS volume, page_id
FROM typed WHERE year(start) BETWEEN 1970 AND 9999
QUALIFY row_number() OVER (
    PARTITION BY venue, key_name, ts ORDER BY page_no DESC, page_id DESC, record_no DESC
) = 1
