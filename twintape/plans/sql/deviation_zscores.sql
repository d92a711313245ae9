-- Each deviation scored against the whole history of its pair and field.
SELECT key_name, day, field, dev, (dev - mean_dev) / nullif(std_dev, 0) AS z,
    coalesce(abs(z) > 7.5, false) AS flagged
FROM paired_prices JOIN deviation_stats USING (key_name, field)
