-- The anchor's four-hour bars in the candle pages.
SELECT * EXCLUDE (venue) FROM paged_bars WHERE venue = 'anchor'
