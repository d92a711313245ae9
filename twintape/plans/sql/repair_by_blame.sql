-- The anchor's prices in place of those that the target is to blame for.
WITH faults AS (
    SELECT key_name, day, list(field) AS bad FROM outlier_blame WHERE blamed = 'target' GROUP BY ALL
), swapped AS (
    SELECT a.* REPLACE (
        CASE WHEN 'open' IN bad THEN open_anchor ELSE open_target END AS open_target,
        CASE WHEN 'high' IN bad THEN high_anchor ELSE high_target END AS high_target,
        CASE WHEN 'low' IN bad THEN low_anchor ELSE low_target END AS low_target,
        CASE WHEN 'close' IN bad THEN close_anchor ELSE close_target END AS close_target
    ), coalesce(len(bad), 0)::INTEGER AS replaced
    FROM align_venues a SEMI JOIN repair_anomalies USING (key_name, day) LEFT JOIN faults USING (key_name, day)
)
SELECT * REPLACE (
    CASE WHEN replaced > 0 AND greatest(open_target, close_target) > high_target
        THEN greatest(open_target, close_target) ELSE high_target END AS high_target,
    CASE WHEN replaced > 0 AND least(open_target, close_target) < low_target
        THEN least(open_target, close_target) ELSE low_target END AS low_target
)
FROM swapped
