-- Each target trade beside the anchor's latest trade of the minute before it.
WITH quotes AS (
    SELECT * FROM trade_tape WHERE venue = 'anchor' AND price > 0
    QUALIFY trade_id = max(trade_id) OVER (PARTITION BY key_name, ts)
), matched AS (
    SELECT t.key_name, t.trade_id, t.ts, t.price,
        CASE WHEN t.ts - a.ts <= INTERVAL 60 SECOND THEN a END AS quote
    FROM trade_tape t ASOF LEFT JOIN quotes a ON a.key_name = t.key_name AND t.ts >= a.ts
    WHERE t.venue = 'target' AND t.price > 0
)
SELECT key_name, trade_id, ts, price, quote.trade_id AS anchor_trade_id, quote.price AS anchor_price,
    epoch_ms(ts) - epoch_ms(quote.ts) AS age_ms, 2 * abs(price - quote.price) / (price + quote.price) AS dev
FROM matched
