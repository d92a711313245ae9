-- The deviations that are flagged once larger ones have been removed, pass by pass.
WITH RECURSIVE passes AS (
    SELECT key_name, day, field, dev, 1 AS round_no, z FROM deviation_zscores WHERE dev IS NOT NULL
    UNION ALL
    SELECT key_name, day, field, dev, round_no + 1,
        CASE WHEN min(dev) OVER rest < max(dev) OVER rest
            THEN (dev - avg(dev) OVER rest) / nullif(stddev_samp(dev) OVER rest, 0)
        END
    FROM (
        SELECT * FROM passes QUALIFY max(abs(z)) OVER (PARTITION BY key_name, field) > 7.5 AND abs(z) <= 7.5
    )
    WINDOW rest AS (PARTITION BY key_name, field)
)
SELECT * FROM passes WHERE abs(z) > 7.5
