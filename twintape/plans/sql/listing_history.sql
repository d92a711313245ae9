-- The runs of consecutive snapshots that list each symbol.
WITH snapshots AS (
    SELECT *, row_number() OVER by_day AS number, lead(snapshot_day) OVER by_day AS next_day
    FROM (SELECT DISTINCT venue, snapshot_day FROM scan_catalogues)
    WINDOW by_day AS (PARTITION BY venue ORDER BY snapshot_day)
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY venue, symbol ORDER BY number) AS run
    FROM scan_catalogues JOIN snapshots USING (venue, snapshot_day)
)
SELECT venue, symbol, min(snapshot_day) AS valid_from, key_name,
    last(next_day ORDER BY number) AS valid_to, count(*) AS snapshots
FROM runs GROUP BY venue, symbol, key_name, run
