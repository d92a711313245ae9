-- Every delivery in both trade archives in common form; ts is null without a valid time.
WITH delivered AS (
    SELECT 'anchor' AS venue, key_name, trade_id,
        make_timestamp_ms(CASE WHEN time_ms BETWEEN 0 AND 253402300799999 THEN time_ms END) AS ts, price, qty,
        CASE is_buyer_maker WHEN true THEN 'sell' WHEN false THEN 'buy' END AS side
    FROM anchor_trades
    UNION ALL
    SELECT 'target', key_name, trade_id,
        CASE WHEN length(time_iso) = 24 AND time_iso >= '1970'
            THEN try_strptime(time_iso, '%Y-%m-%dT%H:%M:%S.%gZ')
        END,
        price, qty, CASE WHEN lower(side) IN ('buy', 'sell') THEN lower(side) END
    FROM target_trades
)
SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price, CASE WHEN isfinite(qty) THEN qty END AS qty)
FROM delivered
