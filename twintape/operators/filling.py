"""Fill gaps in a repaired price history for consumers that need a candle for every day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.candles import is_complete
from twintape.functions.numbers import round_amount
from twintape.operators.resample import fill_missing_periods
from twintape.operators.reshape import unpivot_by_venue
from twintape.settings import ANCHOR, PRICE_COLUMNS, TARGET, OHLCV_COLUMNS, Venue


def fill_gaps(repaired: DataFrame, anchor_candles: DataFrame) -> DataFrame:
    """Return a candle per venue and day for each repaired pair, with its source recorded in `origin`.

    'own' is the venue's candle if all four prices are positive; the anchor falls back to `anchor_candles` on days
    without a repaired row. 'other_venue' is the other venue's candle, scaled by the close ratio when both were last usable.
    'carried' forward-fills the previous close, and 'none' has null prices. Volume is zero except for 'own' candles.
    """
    marked = repaired.withColumn("is_repaired", F.lit(True))
    all_days = fill_missing_periods(
        marked, ["key_name"], "day", F.expr("INTERVAL 1 DAY"), []
    )
    fallback = anchor_candles.select(
        "key_name",
        "day",
        *(round_amount(field).alias(field) for field in OHLCV_COLUMNS),
    )
    paired = all_days.join(fallback, ["key_name", "day"], "left").withColumns(
        {
            f"{field}_anchor": F.nvl2("is_repaired", f"{field}_anchor", field)
            for field in OHLCV_COLUMNS
        }
    )
    filled = paired.withColumns(
        {
            ANCHOR.name: _build_filled_candle(ANCHOR, TARGET),
            TARGET.name: _build_filled_candle(TARGET, ANCHOR),
        }
    )
    return unpivot_by_venue(filled, ["key_name", "day"], candle="{}").select(
        "venue", "key_name", "day", "candle.*"
    )


def _is_usable(venue: Venue) -> Column:
    return is_complete(f"_{venue.name}") & (
        F.least(*(f"{field}_{venue.name}" for field in PRICE_COLUMNS)) > 0
    )


def _build_filled_candle(venue: Venue, other_venue: Venue) -> Column:
    fill_window = (
        Window.partitionBy("key_name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    has_own = _is_usable(venue)
    has_other = _is_usable(other_venue)
    close_ratio = F.when(
        has_own & has_other,
        F.col(f"close_{venue.name}") / F.col(f"close_{other_venue.name}"),
    )
    scale = F.coalesce(
        F.last(close_ratio, ignorenulls=True).over(fill_window), F.lit(1.0)
    )

    def resolve_price(field: str) -> Column:
        return F.when(has_own, F.col(f"{field}_{venue.name}")).when(
            has_other, F.col(f"{field}_{other_venue.name}") * scale
        )

    last_close = F.last(resolve_price("close"), ignorenulls=True).over(fill_window)
    origin = (
        F.when(has_own, "own")
        .when(has_other, "other_venue")
        .when(last_close.isNotNull(), "carried")
    )
    return F.struct(
        *(
            F.coalesce(resolve_price(field), last_close).alias(field)
            for field in PRICE_COLUMNS
        ),
        F.when(has_own, F.col(f"volume_{venue.name}")).otherwise(0.0).alias("volume"),
        origin.otherwise("none").alias("origin"),
    )
