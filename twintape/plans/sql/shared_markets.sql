-- The unambiguous pairs that split into a base and a quote asset.
SELECT key_name, split_part(anchor_name, '/', 1) AS base, split_part(anchor_name, '/', 2) AS quote
FROM unambiguous_pairs WHERE len(string_split(anchor_name, '/')) = 2
