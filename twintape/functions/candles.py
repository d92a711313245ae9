"""Expressions over a candle's OHLCV columns. `suffix` selects one venue's columns in an aligned row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twintape.functions.columns import null_as_false
from twintape.settings import PRICE_COLUMNS, OHLCV_COLUMNS


def candle_aggregates(suffix: str = "") -> list[Column]:
    """Return aggregate expressions that roll up a group of candles into one, ordered by `ts` and ignoring nulls."""
    open_, high, low, close, volume = (name + suffix for name in OHLCV_COLUMNS)
    ts = F.col("ts")
    return [
        F.min_by(open_, F.when(F.isnotnull(open_), ts)).alias(open_),
        F.max(high).alias(high),
        F.min(low).alias(low),
        F.max_by(close, F.when(F.isnotnull(close), ts)).alias(close),
        F.zeroifnull(F.sum(volume)).alias(volume),
    ]


def price_columns(suffix: str = "") -> list[Column]:
    """Return the open, high, low and close columns."""
    return [F.col(name + suffix) for name in PRICE_COLUMNS]


def is_complete(suffix: str = "") -> Column:
    """Check whether all OHLC prices are non-null."""
    open_, high, low, close = price_columns(suffix)
    return open_.isNotNull() & high.isNotNull() & low.isNotNull() & close.isNotNull()


def is_flat(suffix: str = "") -> Column:
    """Check whether all OHLC prices are non-null and equal."""
    open_, high, low, close = price_columns(suffix)
    return null_as_false((open_ == high) & (high == low) & (low == close))


def is_inconsistent(suffix: str = "") -> Column:
    """Check whether all OHLC prices are non-null and the open or close is above the high or below the low."""
    open_, high, low, close = price_columns(suffix)
    return is_complete(suffix) & (
        (F.greatest(open_, close) > high) | (F.least(open_, close) < low)
    )
