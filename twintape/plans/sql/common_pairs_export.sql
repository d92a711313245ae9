-- The pairs listed on both venues.
SELECT a.symbol AS anchor_name, key_name, t.symbol AS target_name
FROM current_symbols a JOIN current_symbols t USING (key_name)
WHERE a.venue = 'anchor' AND t.venue = 'target'
