-- The type that all values of each text column fit, in the whole archive and within each pair.
WITH cells AS (
    SELECT 'target_bars' AS source, symbol AS pair,
        unnest(['symbol', 'time_iso', 'open', 'high', 'low', 'close', 'volume']) AS column_name,
        unnest([symbol, time_iso, open, high, low, close, volume]) AS value
    FROM target_bars
    UNION ALL
    SELECT 'target_trades', key_name, unnest(['key_name', 'time_iso', 'side']), unnest([key_name, time_iso, side])
    FROM target_trades
), numbers AS (
    SELECT *, unnest(['table', 'pair']) AS scope, unnest(['', pair]) AS pair_name,
        CASE WHEN isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(value, ' *[+-]?\d+ *') THEN try_cast(value AS BIGINT) END AS whole
    FROM cells
)
SELECT source, scope, pair_name, column_name,
    CASE
        WHEN count(value) = 0 OR count(number) < count(value) THEN 'string'
        WHEN count(whole) = count(value) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(value) AS value_count, count(value) - count(number) AS non_numeric,
    CASE WHEN inferred_type <> 'string' THEN min(number) END AS min_value,
    CASE WHEN inferred_type <> 'string' THEN max(number) END AS max_value,
    min(value) FILTER (number IS NULL) AS bad_example
FROM numbers GROUP BY source, scope, pair_name, column_name
