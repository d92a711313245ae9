-- Three common pairs, drawn with seed 42.
SELECT (row_number() OVER (ORDER BY md5(concat_ws(':', '42', anchor_name, target_name))))::INTEGER AS draw_no, *
FROM common_pairs_export QUALIFY draw_no <= 3
