-- Each month's ten pairs with the greatest mean deviation between repaired closes.
WITH months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, key_name,
        count(*) AS days, avg(dev) AS mean_dev, max(dev) AS max_dev
    FROM (
        SELECT *, 2 * abs(close_anchor - close_target) / (close_anchor + close_target) AS dev
        FROM repair_anomalies WHERE close_anchor > 0 AND close_target > 0
    ) GROUP BY ALL
)
SELECT month_start, key_name,
    (row_number() OVER (PARTITION BY month_start ORDER BY round(mean_dev, 12) DESC, key_name))::INTEGER AS place,
    days, mean_dev, max_dev
FROM months QUALIFY place <= 10
