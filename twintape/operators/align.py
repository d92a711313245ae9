"""Align the two venues' daily candles by pair and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.numbers import round_amount
from twintape.operators.resample import to_date_keyed
from twintape.operators.reshape import add_venue_suffix
from twintape.settings import ANCHOR, PAIRED_OHLCV_COLUMNS, TARGET


def join_venues(anchor: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join the venues on key_name and ts. `found_in` is 'both', 'anchor' or 'target'."""
    anchor = add_venue_suffix(anchor, ANCHOR).withColumn("on_anchor", F.lit(True))
    target = add_venue_suffix(target, TARGET).withColumn("on_target", F.lit(True))
    found_in = F.when(F.isnull("on_target"), ANCHOR.name).when(
        F.isnull("on_anchor"), TARGET.name
    )
    joined = anchor.join(target, ["key_name", "ts"], "full")
    return joined.withColumn("found_in", found_in.otherwise("both")).drop(
        "on_anchor", "on_target"
    )


def align(anchor_sessions: DataFrame, target: DataFrame) -> DataFrame:
    """Return both venues' rounded OHLCV values for each target `day` within the pair's anchor date range.

    Days with no anchor bars are included, with null anchor prices and zero anchor volume. Filtering on
    the anchor's first and last day avoids generating the missing dates, and leaves the rows partitioned
    by pair for downstream steps.
    """
    pair_window = Window.partitionBy("key_name")
    anchor_day = F.when(F.col("found_in") != TARGET.name, F.col("day"))
    in_anchor_range = F.col("day").between(
        F.min(anchor_day).over(pair_window), F.max(anchor_day).over(pair_window)
    )
    aligned = (
        to_date_keyed(join_venues(anchor_sessions, target))
        .withColumn("covered", in_anchor_range)
        .filter(F.col("covered") & (F.col("found_in") != ANCHOR.name))
        .withColumn("volume_anchor", F.zeroifnull("volume_anchor"))
    )
    return round_candle_values(aligned.select("key_name", "day", *PAIRED_OHLCV_COLUMNS))


def round_candle_values(paired: DataFrame) -> DataFrame:
    """Round both venues' OHLCV values to eight decimal places."""
    return paired.withColumns(
        {name: round_amount(name) for name in PAIRED_OHLCV_COLUMNS}
    )
