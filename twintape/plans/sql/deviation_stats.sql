-- The mean and sample standard deviation of the deviations of each pair and field.
SELECT key_name, field, count(dev) AS n, avg(dev) AS mean_dev,
    CASE WHEN n > 1 AND min(dev) = max(dev) THEN 0 ELSE stddev_samp(dev) END AS std_dev
FROM paired_prices GROUP BY key_name, field
