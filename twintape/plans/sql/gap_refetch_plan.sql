-- One window for the missing days in each page-long period of the calendar.
WITH missing AS (
    SELECT venue, key_name, gap_start, gap_start + unnest(range(days_missing))::INTEGER AS day FROM calendar_gaps
), names AS (
    SELECT 'anchor' AS venue, symbol, replace(symbol, '/', '') AS key_name FROM anchor_bars
    UNION SELECT 'target', symbol, replace(symbol, '-', '') FROM target_bars
)
SELECT venue, symbol, min(day) + INTERVAL 16 HOUR AS window_start, max(day) + INTERVAL 40 HOUR AS window_end,
    count(DISTINCT gap_start) AS gaps, count(*) AS days_missing
FROM missing JOIN names USING (venue, key_name)
GROUP BY venue, symbol, floor((day - DATE '1970-01-01') / CASE venue WHEN 'anchor' THEN 83 ELSE 200 END)
