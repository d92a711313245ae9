-- Four-hour candles from each venue's trades.
SELECT venue, key_name, time_bucket(INTERVAL 4 HOUR, ts) AS bar_start,
    arg_min(price, tape_no) AS open, max(price) AS high, min(price) AS low, arg_max(price, tape_no) AS close,
    sum(qty) AS volume, sum(price * qty) / sum(qty) AS vwap,
    coalesce(sum(qty) FILTER (side = 'buy'), 0) AS buy_volume,
    coalesce(sum(qty) FILTER (side = 'sell'), 0) AS sell_volume, count(*) AS trades
FROM trade_tape WHERE price > 0 AND qty > 0 GROUP BY ALL
