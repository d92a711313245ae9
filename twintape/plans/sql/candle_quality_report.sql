-- Counts of faulty daily candles per venue and pair.
WITH candles AS (
    SELECT 'anchor' AS venue, key_name, day, open, high, low, close, volume FROM session_daily_candles
    UNION ALL
    SELECT 'target', key_name, ts::DATE, open, high, low, close, volume FROM target_daily_candles
)
SELECT venue, key_name, min(day) AS first_day, max(day) AS last_day, count(*) AS candles,
    count(*) FILTER (open + high + low + close IS NULL) AS missing_price,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS zero_price,
    count(*) FILTER (open = high AND open = low AND open = close) AS flat,
    count(*) FILTER (volume = 0) AS zero_volume,
    count(*) FILTER (
        open + high + low + close IS NOT NULL
        AND (high < greatest(open, low, close) OR low > least(open, high, close))
    ) AS inconsistent
FROM candles GROUP BY venue, key_name
