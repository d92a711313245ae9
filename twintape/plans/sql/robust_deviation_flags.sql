-- The deviations that are abnormal by their distance from the median.
WITH centred AS (
    SELECT *, median(dev) OVER (PARTITION BY key_name, field) AS median_dev FROM deviation_zscores
), spread AS (
    SELECT *, median(abs(dev - median_dev)) OVER (PARTITION BY key_name, field) AS mad FROM centred
)
SELECT key_name, day, field, dev, median_dev, mad,
    (dev - median_dev) / nullif(1.4826 * mad, 0) AS robust_z, flagged AS flagged_by_zscore
FROM spread WHERE abs(robust_z) > 7.5
