"""Venue definitions, reconciliation rules and shared column names."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Venue:
    """A venue's symbol format and pagination settings."""

    name: str
    separator: str
    bar_hours: int
    bars_per_page: int
    pages_forwards: bool
    recent_trades: int

    @property
    def page_hours(self) -> int:
        """The number of hours covered by a full page of bars."""
        return self.bars_per_page * self.bar_hours


ANCHOR = Venue(
    "anchor",
    "/",
    bar_hours=4,
    bars_per_page=500,
    pages_forwards=True,
    recent_trades=1000,
)
TARGET = Venue(
    "target",
    "-",
    bar_hours=24,
    bars_per_page=200,
    pages_forwards=False,
    recent_trades=100,
)
VENUES = (ANCHOR, TARGET)


@dataclass(frozen=True)
class Rules:
    """Reconciliation parameters.

    Attributes:
        session_hour: UTC hour at which a trading day starts.
        min_history: a pair is repaired only if the venues overlap on more than this many days.
        threshold: a deviation between venues is anomalous if its absolute z-score exceeds this value.
        trim: days dropped from the start of each repaired pair, where prices are often zero.
    """

    session_hour: int = 16
    min_history: int = 366
    threshold: float = 7.5
    trim: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.session_hour < 24:
            raise ValueError(
                f"session_hour must be from 0 to 23, not {self.session_hour}"
            )
        if self.threshold <= 0:
            raise ValueError(f"threshold must be positive, not {self.threshold}")
        if self.min_history < 0 or self.trim < 0:
            raise ValueError("min_history and trim must not be negative")


DEFAULT_RULES = Rules()
DEFAULT_SEED = 42
PANEL_PAIRS = 3

# Number of hash buckets for tables that are updated per pair. More buckets make small updates cheaper.
PAIR_BUCKETS = 256
# Within a bucket, trades are partitioned into blocks of 2**24 ids. New trades fall in their pair's last block.
TRADE_BLOCK_BITS = 24

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
PAIRED_OHLCV_COLUMNS = tuple(
    f"{column}_{venue.name}" for venue in VENUES for column in OHLCV_COLUMNS
)

BAR_KEY = ("venue", "key_name", "ts")
TRADE_KEY = ("venue", "key_name", "trade_id")
