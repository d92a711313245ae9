-- Each common pair's shared history and status.
SELECT anchor_name, target_name, key_name, count(day) AS joined_days, min(day) AS first_day, max(day) AS last_day,
    CASE
        WHEN key_name NOT IN (SELECT key_name FROM unambiguous_pairs) THEN 'ambiguous'
        WHEN count(day) > 366 THEN 'accepted'
        ELSE 'rejected'
    END AS status
FROM common_pairs_export LEFT JOIN align_venues USING (key_name)
GROUP BY anchor_name, target_name, key_name
