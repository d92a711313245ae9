-- Three accepted pairs, drawn with seed 42.
SELECT (row_number() OVER (ORDER BY md5('42:' || key_name), key_name))::INTEGER AS draw_no,
    anchor_name, key_name, target_name, joined_days
FROM pair_eligibility WHERE status = 'accepted' QUALIFY draw_no <= 3
