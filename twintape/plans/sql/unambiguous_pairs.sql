-- The common pairs that match once and split alike.
SELECT * FROM common_pairs_export
QUALIFY count(*) OVER (PARTITION BY key_name) = 1 AND replace(anchor_name, '/', '-') = target_name
