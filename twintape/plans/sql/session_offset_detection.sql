-- How well the venues' closes agree for each hour at which the day might start.
WITH closes AS (
    SELECT key_name, offset_hours, date_trunc('day', ts - to_hours(offset_hours)) AS midnight,
        arg_max(close, ts) AS a
    FROM (SELECT *, unnest([0, 4, 8, 12, 16, 20]) AS offset_hours FROM bars WHERE venue = 'anchor')
    GROUP BY ALL
), fits AS (
    SELECT c.key_name, offset_hours, count(*) AS days, median(2 * abs(a - close) / (a + close)) AS median_dev
    FROM closes c JOIN target_daily_candles t ON t.key_name = c.key_name AND t.ts = c.midnight
    WHERE a > 0 AND close > 0 GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY key_name ORDER BY median_dev, offset_hours) = 1 AS is_best FROM fits
