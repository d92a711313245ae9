-- The type that all values of each trade field fit.
WITH numbers AS (
    SELECT *, CASE WHEN isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(value, ' *[+-]?\d+ *') THEN try_cast(value AS BIGINT) END AS whole
    FROM flatten_json_records
)
SELECT venue, field,
    CASE
        WHEN count(value) = 0 OR count(number) < count(value) THEN 'string'
        WHEN count(whole) = count(value) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(value) AS value_count, count(value) - count(number) AS non_numeric,
    CASE WHEN inferred_type <> 'string' THEN min(number) END AS min_value,
    CASE WHEN inferred_type <> 'string' THEN max(number) END AS max_value
FROM numbers GROUP BY venue, field
