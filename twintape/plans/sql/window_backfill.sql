-- What fetching every planned window from the recorded pages adds to the archives.
WITH windows AS (
    SELECT *, replace(symbol, CASE venue WHEN 'anchor' THEN '/' ELSE '-' END, '') AS key_name
    FROM (
        SELECT venue, symbol, window_start, window_end FROM plan_backfill_pages
        UNION SELECT venue, symbol, window_start, window_end FROM gap_refetch_plan
    )
), answers AS (
    SELECT w.*, b.ts FROM windows w
    LEFT JOIN paged_bars b ON b.venue = w.venue AND b.key_name = w.key_name AND b.ts >= window_start AND b.ts < window_end
), fetched AS (
    SELECT DISTINCT venue, key_name, ts, change,
        CASE WHEN venue = 'anchor' THEN (ts - INTERVAL 16 HOUR)::DATE WHEN ts = ts::DATE THEN ts::DATE END AS day
    FROM answers JOIN merge_candle_pages USING (venue, key_name, ts)
), changes AS (
    SELECT f.venue, f.key_name, count(*) FILTER (change = 'inserted') AS added,
        count(*) FILTER (change = 'updated') AS revised, count(DISTINCT day) FILTER (gap_start IS NOT NULL) AS recovered
    FROM fetched f
    LEFT JOIN calendar_gaps g ON g.venue = f.venue AND g.key_name = f.key_name AND day BETWEEN gap_start AND gap_end
    GROUP BY ALL
), held AS (SELECT venue, key_name, count(*) AS bars_before FROM archived_bars GROUP BY ALL)
SELECT venue, key_name, count(DISTINCT (symbol, window_start, window_end)) AS windows,
    count(*) - count(ts) AS empty_windows, count(ts) AS bars_fetched,
    coalesce(max(added), 0) AS inserted, coalesce(max(revised), 0) AS updated,
    coalesce(max(bars_before), 0) + inserted AS bars_after, coalesce(max(recovered), 0) AS days_recovered
FROM answers LEFT JOIN changes USING (venue, key_name) LEFT JOIN held USING (venue, key_name)
GROUP BY venue, key_name
