"""DataFrame transformations that process all pairs at once.

A pair's daily candles are bounded by the number of days, so they fit in one window partition. Trades
and duplicate records are unbounded, so they are pre-aggregated before a shuffle or split across partitions.
"""
