-- Daily log returns, 30-day volatility and drawdown of each venue's repaired closes.
WITH closes AS (
    SELECT venue, key_name, day, CASE WHEN price > 0 THEN price END AS close
    FROM (
        SELECT *, unnest(['anchor', 'target']) AS venue, unnest([close_anchor, close_target]) AS price
        FROM repair_anomalies
    )
), moves AS (
    SELECT c.*, ln(c.close / p.close) AS log_return
    FROM closes c LEFT JOIN closes p ON p.venue = c.venue AND p.key_name = c.key_name AND p.day = c.day - 1
)
SELECT venue, key_name, day, log_return,
    stddev_samp(log_return) OVER (by_day RANGE INTERVAL 29 DAY PRECEDING) AS volatility_30d,
    1 - close / max(close) OVER by_day AS drawdown
FROM moves WINDOW by_day AS (PARTITION BY venue, key_name ORDER BY day)
