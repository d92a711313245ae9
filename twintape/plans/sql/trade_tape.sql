-- Each archived trade once, numbered per pair across both venues.
SELECT *, row_number() OVER (PARTITION BY key_name ORDER BY ts, venue, trade_id) AS tape_no
FROM (SELECT DISTINCT * FROM archived_trade_copies WHERE ts IS NOT NULL)
