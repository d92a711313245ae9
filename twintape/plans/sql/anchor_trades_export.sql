-- Each pair's latest 1000 trades in the anchor's pages.
SELECT key_name, trade_id, round_even(COLUMNS('^(price|qty|quote_qty)$') * 1e8, 0) / 1e8 AS '\1',
    epoch_ms(ts) AS time_ms, is_buyer_maker, is_best_match
FROM paged_trades WHERE venue = 'anchor'
QUALIFY row_number() OVER (PARTITION BY key_name ORDER BY ts DESC, trade_id DESC) <= 1000
