-- Repaired candles: first the opens, then the closes from the repaired opens, then the extremes.
WITH flags AS (
    SELECT key_name, day, coalesce(list(field) FILTER (flagged), []) AS bad FROM deviation_zscores GROUP BY ALL
), opens AS (
    SELECT * REPLACE (
        CASE WHEN 'open' IN bad THEN lag(close_target) OVER by_day ELSE open_target END AS open_target
    )
    FROM align_venues JOIN flags USING (key_name, day)
    WINDOW by_day AS (PARTITION BY key_name ORDER BY day)
    QUALIFY count(*) OVER (PARTITION BY key_name) > 366
)
SELECT * EXCLUDE (bad) REPLACE (
    CASE WHEN 'close' IN bad THEN lead(open_target) OVER by_day ELSE close_target END AS close_target,
    CASE WHEN 'high' IN bad AND high_target > high_anchor THEN high_anchor ELSE high_target END AS high_target,
    CASE WHEN 'low' IN bad AND low_target < low_anchor THEN low_anchor ELSE low_target END AS low_target
)
FROM opens
WINDOW by_day AS (PARTITION BY key_name ORDER BY day)
QUALIFY row_number() OVER by_day > 3
