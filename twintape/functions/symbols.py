"""Column expressions for trading pair symbols and venue-specific values."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from twintape.functions.columns import ColumnOrName, as_column
from twintape.settings import ANCHOR, TARGET, Venue


def is_venue(venue: Venue) -> Column:
    """Check whether the `venue` column matches the given venue."""
    return F.col("venue") == venue.name


def is_known_venue() -> Column:
    """Check whether the `venue` column matches the anchor or target venue."""
    return F.col("venue").isin(ANCHOR.name, TARGET.name)


def by_venue(value_fn: Callable[[Venue], object]) -> Column:
    """Return `value_fn(venue)`, a literal or a column, for each row's venue, or null for unknown venues."""
    return F.when(is_venue(ANCHOR), value_fn(ANCHOR)).when(
        is_venue(TARGET), value_fn(TARGET)
    )


def key_name(symbol: ColumnOrName, venue: Venue) -> Column:
    """Build a pair's cross-venue join key by removing the venue's separator from the symbol."""
    return F.replace(symbol, F.lit(venue.separator)).alias("key_name")


def has_same_assets(anchor_symbol: ColumnOrName, target_symbol: ColumnOrName) -> Column:
    """Check whether two symbols split into the same assets. AB/CD and A-BCD share a join key but not assets."""
    return F.translate(anchor_symbol, ANCHOR.separator, TARGET.separator) == as_column(
        target_symbol
    )


def normalise_name(name: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert ASCII letters to upper case."""
    return F.translate(F.trim(name), string.ascii_lowercase, string.ascii_uppercase)
