-- Each common pair's unrepaired days in the candle pages, without its last two.
-- bars: paged_bars
SELECT target_name, period_start AS day,
    round_even(COLUMNS('^(.*_anchor|.*_target)$') * 1e8, 0) / 1e8 AS '\1'
FROM paired_periods JOIN unambiguous_pairs USING (key_name) WHERE width = 'day'
QUALIFY period_start <= max(period_start) OVER (PARTITION BY key_name) - 2
