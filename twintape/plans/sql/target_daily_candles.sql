-- The target's daily bars, numbered per pair.
SELECT key_name, ts, open, high, low, close, volume,
    row_number() OVER (PARTITION BY key_name ORDER BY ts) AS row_no
FROM bars WHERE venue = 'target'
