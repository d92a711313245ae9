-- The bars that the daily candles are built from, unless a statement names others.
SELECT * FROM archived_bars
