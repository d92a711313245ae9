-- The newest copy of each trade in the trade pages, with the fields of either venue.
WITH typed AS (
    SELECT *, replace(symbol, CASE venue WHEN 'anchor' THEN '/' ELSE '-' END, '') AS key_name,
        item ->> CASE venue WHEN 'anchor' THEN 'id' ELSE 'trade_id' END AS id,
        CASE
            WHEN venue = 'anchor' AND regexp_full_match(item ->> 'time', '\d{1,15}')
                THEN make_timestamp_ms(try_cast(item ->> 'time' AS BIGINT))
            WHEN venue = 'target' AND length(item ->> 'timestamp') = 24
                THEN try_strptime(item ->> 'timestamp', '%Y-%m-%dT%H:%M:%S.%gZ')
        END AS ts,
        list_transform(
            json_extract_string(item, ['price', 'qty', 'size', 'quoteQty']),
            lambda x: CASE WHEN isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END
        ) AS amounts,
        list_transform(
            json_extract(item, ['isBuyerMaker', 'isBestMatch']),
            lambda x: CASE x::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        ) AS flags
    FROM trade_records
)
SELECT venue, key_name, try_cast(id AS BIGINT) AS trade_id, ts, amounts[1] AS price,
    CASE venue WHEN 'anchor' THEN amounts[2] ELSE amounts[3] END AS qty, amounts[4] AS quote_qty,
    flags[1] AS is_buyer_maker, flags[2] AS is_best_match,
    item ->> 'timestamp' AS time_iso, item ->> 'side' AS side, item
FROM typed WHERE regexp_full_match(id, '-?\d+') AND year(ts) BETWEEN 1970 AND 9999
QUALIFY row_number() OVER (
    PARTITION BY venue, key_name, trade_id ORDER BY page_no DESC, page_id DESC, record_no DESC
) = 1
