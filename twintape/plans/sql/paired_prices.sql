-- Both venues' prices and their deviation, per pair, day and field.
SELECT key_name, day, field, a, t, 2 * abs(a - t) / nullif(a + t, 0) AS dev
FROM (
    SELECT key_name, day, unnest(['open', 'high', 'low', 'close']) AS field,
        unnest([open_anchor, high_anchor, low_anchor, close_anchor]) AS a,
        unnest([open_target, high_target, low_target, close_target]) AS t
    FROM align_venues
)
