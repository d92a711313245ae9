-- Both venues' rounded candles on the days that both have.
SELECT key_name, ts::DATE AS day, round_even(COLUMNS('^(.*_anchor|.*_target)$') * 1e8, 0) / 1e8 AS '\1'
FROM align_venues_outer WHERE found_in = 'both'
