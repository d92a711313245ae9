-- The ranges of absent trade ids of each venue and pair.
SELECT venue, key_name, trade_id + 1 AS first_missing_id, lead(trade_id) OVER by_id - 1 AS last_missing_id,
    last_missing_id - trade_id AS missing, ts AS ts_before, lead(ts) OVER by_id AS ts_after
FROM (SELECT DISTINCT venue, key_name, trade_id, ts FROM archived_trade_copies)
WINDOW by_id AS (PARTITION BY venue, key_name ORDER BY trade_id)
QUALIFY missing > 0
