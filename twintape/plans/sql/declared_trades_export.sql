-- Each paged trade with the price, quantity and match fields of its newest copy.
WITH declared AS (
    SELECT *, item ->> '$.match.lane' AS lane,
        CASE WHEN try_cast(lane AS DOUBLE) % 1 = 0 THEN try_cast(lane AS BIGINT) END AS match_lane
    FROM paged_trades
)
SELECT venue, key_name, trade_id, ts, round_even(price * 1e8, 0) / 1e8 AS price, round_even(qty * 1e8, 0) / 1e8 AS qty,
    nullif(item ->> '$.match.engine', '') AS match_engine, match_lane,
    (
        list_count([item ->> 'price', item ->> if(venue = 'anchor', 'qty', 'size'), lane])
        - list_count([price, qty, match_lane])
    )::INTEGER AS misfits
FROM declared
