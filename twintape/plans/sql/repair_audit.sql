-- Each target price before and after repair.
WITH repaired AS (
    SELECT key_name, day, unnest(['open', 'high', 'low', 'close']) AS field,
        unnest([open_target, high_target, low_target, close_target]) AS after_value
    FROM repair_anomalies
)
SELECT key_name, day, field, t AS before_value, after_value, a AS anchor_value, z,
    CASE
        WHEN NOT flagged THEN 'unflagged'
        WHEN after_value IS NULL THEN 'nulled'
        WHEN after_value = t THEN 'kept'
        ELSE 'replaced'
    END AS outcome
FROM repaired
JOIN paired_prices USING (key_name, day, field)
JOIN deviation_zscores USING (key_name, day, field)
