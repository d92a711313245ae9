-- The deviations that are abnormal against the 366 days before them.
WITH compared AS (
    SELECT key_name, day, field, dev, flagged, count(*) OVER past AS n,
        avg(dev) OVER past AS mean, stddev_samp(dev) OVER past AS spread,
        min(dev) OVER past < max(dev) OVER past AS varies
    FROM deviation_zscores WHERE dev IS NOT NULL
    WINDOW past AS (
        PARTITION BY key_name, field ORDER BY day
        RANGE BETWEEN INTERVAL 366 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT key_name, day, field, dev, n, (dev - mean) / nullif(spread, 0) AS z, flagged AS flagged_in_hindsight
FROM compared WHERE n >= 59 AND varies AND abs(z) > 7.5
