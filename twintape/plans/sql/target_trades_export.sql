-- Each pair's latest 100 trades in the target's pages.
SELECT key_name, time_iso, trade_id, round_even(price * 1e8, 0) / 1e8 AS price,
    round_even(qty * 1e8, 0) / 1e8 AS size, nullif(side, '') AS side
FROM paged_trades WHERE venue = 'target'
QUALIFY row_number() OVER (PARTITION BY key_name ORDER BY ts DESC, trade_id DESC) <= 100
