-- What each threshold flags, against the analysts' latest verdicts.
WITH verdicts AS (
    SELECT replace(symbol, '-', '') AS key_name, session_day AS day, arg_max(is_bad, review_id) AS is_bad
    FROM bar_reviews WHERE is_bad IS NOT NULL GROUP BY ALL
), thresholds AS (
    SELECT unnest([3, 4, 5, 6, 7.5, 10])::DOUBLE AS threshold
), days AS (
    SELECT threshold, key_name, day, count(*) FILTER (abs(z) > threshold) AS flags
    FROM thresholds LEFT JOIN deviation_zscores ON true GROUP BY ALL
)
SELECT threshold, sum(flags)::BIGINT AS flagged_values, count(*) FILTER (flags > 0) AS flagged_days,
    count(DISTINCT key_name) FILTER (flags > 0) AS flagged_pairs,
    count(*) FILTER (flags > 0 AND is_bad) AS caught,
    count(*) FILTER (flags > 0 AND NOT is_bad) AS false_alarms,
    count(*) FILTER (flags = 0 AND is_bad) AS missed
FROM days LEFT JOIN verdicts USING (key_name, day) GROUP BY threshold
