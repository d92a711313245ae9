-- The venues' last prices in each minute in which both traded.
WITH minutes AS (
    SELECT venue, key_name, date_trunc('minute', ts) AS minute_start,
        arg_max(price, tape_no) AS price, count(*) AS trades
    FROM trade_tape WHERE price > 0 GROUP BY ALL
)
SELECT key_name, minute_start, a.price AS price_anchor, t.price AS price_target,
    a.trades AS trades_anchor, t.trades AS trades_target, 2 * abs(a.price - t.price) / (a.price + t.price) AS dev
FROM minutes a JOIN minutes t USING (key_name, minute_start) WHERE a.venue = 'anchor' AND t.venue = 'target'
