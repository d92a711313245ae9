-- Each pair's latest 1000 anchor and 100 target trades.
SELECT venue, key_name, trade_id,
    (row_number() OVER (PARTITION BY venue, key_name ORDER BY ts DESC, trade_id DESC))::INTEGER AS recency,
    ts, round_even(price * 1e8, 0) / 1e8 AS price, round_even(qty * 1e8, 0) / 1e8 AS qty, side
FROM trade_tape QUALIFY recency <= CASE venue WHEN 'anchor' THEN 1000 ELSE 100 END
