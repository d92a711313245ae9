-- The archived bars that were delivered more than once.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY venue, key_name, ts ORDER BY page_no DESC, bar_id DESC) AS age
    FROM archived_bar_copies WHERE year(ts) >= 1970
)
SELECT venue, key_name, ts, count(*) AS copies, count(DISTINCT [open, high, low, close, volume]) AS versions,
    arg_min(bar_id, age) AS winning_bar_id, coalesce(sum(volume) FILTER (age > 1), 0) AS surplus_volume
FROM ranked GROUP BY venue, key_name, ts HAVING count(*) > 1
