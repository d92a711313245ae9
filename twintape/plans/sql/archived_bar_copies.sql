-- Every delivery in both bar archives that has a real time, typed.
WITH delivered AS (
    SELECT 'anchor' AS venue, replace(symbol, '/', '') AS key_name, page_no, bar_id,
        make_timestamp_ms(CASE WHEN time_ms BETWEEN 0 AND 253402300799999 THEN time_ms END) AS start,
        [open, high, low, close, volume] AS numbers
    FROM anchor_bars
    UNION ALL
    SELECT 'target', replace(symbol, '-', ''), page_no, bar_id, try_strptime(time_iso, '%Y-%m-%dT%H:%M:%S.%gZ'),
        list_transform([open, high, low, close, volume], lambda x: try_cast(x AS DOUBLE))
    FROM target_bars WHERE length(time_iso) = 24
), typed AS (
    SELECT *, list_transform(numbers, lambda x: CASE WHEN isfinite(x) THEN x END) AS v FROM delivered
)
SELECT venue, key_name,
    CASE WHEN venue = 'target' AND hour(start) = 16 THEN start - INTERVAL 16 HOUR ELSE start END AS ts,
    v[1] AS open, v[2] AS high, v[3] AS low, v[4] AS close, v[5] AS volume, page_no, bar_id
FROM typed WHERE year(start) >= 1
