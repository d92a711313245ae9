-- Both venues' candles by week and month.
SELECT * FROM paired_periods WHERE width <> 'day'
