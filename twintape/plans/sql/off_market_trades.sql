-- The trades more than 10% from the median price, to a basis point, of a bar with five or more.
WITH compared AS (
    SELECT *, count(*) OVER bar AS size, exp(median(round_even(ln(price) * 1e4, 0)) OVER bar / 1e4) AS market_price
    FROM trade_tape WHERE price > 0 AND qty > 0
    WINDOW bar AS (PARTITION BY venue, key_name, time_bucket(INTERVAL 4 HOUR, ts))
)
SELECT venue, key_name, trade_id, ts, price, qty, market_price,
    2 * abs(price - market_price) / (price + market_price) AS dev
FROM compared WHERE size >= 5 AND dev > 0.1
