-- Runs of days on which the target stood at one price.
WITH flat AS (
    SELECT key_name, ts::DATE AS day, open AS price, volume,
        day - (row_number() OVER (PARTITION BY key_name, open ORDER BY ts))::INTEGER AS run
    FROM target_daily_candles WHERE ts = ts::DATE AND open = high AND open = low AND open = close
)
SELECT key_name, min(day) AS first_day, max(day) AS last_day, count(*) AS days, price,
    coalesce(sum(f.volume), 0) AS volume_target, coalesce(sum(a.volume), 0) AS volume_anchor
FROM flat f LEFT JOIN session_daily_candles a USING (key_name, day)
GROUP BY key_name, price, run HAVING count(*) > 1
