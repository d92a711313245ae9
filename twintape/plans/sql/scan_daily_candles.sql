-- The target's daily bars in the candle pages.
SELECT * EXCLUDE (venue) FROM paged_bars WHERE venue = 'target'
