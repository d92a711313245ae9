"""Maintain an SCD Type 2 history of the symbols listed on each venue.

A *period* is a run of consecutive snapshots that list a symbol. It is valid from its first snapshot to
the venue's first snapshot without the symbol; `valid_to` is null while the symbol is still listed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twintape.operators.intervals import merge_intervals
from twintape.storage.scratch import materialize

PERIOD_SCHEMA = "venue string, symbol string, valid_from date, key_name string, valid_to date, snapshots bigint"
SNAPSHOT_SCHEMA = "venue string, snapshot_day date"

_SYMBOL_KEY = ("venue", "symbol", "key_name")


def apply_snapshots(
    periods: DataFrame, applied_snapshots: DataFrame, listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge `listings` into the `periods` that were built from `applied_snapshots`.

    Returns the updated periods and the snapshots that they cover. Listings may contain duplicate snapshots,
    late-arriving pages or out-of-order snapshots. The result is always the same as processing all
    listings in a single batch.
    """
    # At most one row per venue and calendar day, so this and the lookups derived from it are safe to broadcast.
    calendar = _number_snapshots(applied_snapshots, listings)
    new_ranges = listings.join(F.broadcast(calendar), ["venue", "snapshot_day"]).select(
        *_SYMBOL_KEY, F.col("number").alias("first"), F.col("number").alias("last")
    )
    merged_ranges = merge_intervals(
        _periods_to_snapshot_ranges(periods, calendar).unionByName(new_ranges),
        _SYMBOL_KEY,
        "first",
        "last",
        1,
    )

    valid_from_lookup = calendar.selectExpr(
        "venue", "number AS first", "snapshot_day AS valid_from"
    )
    valid_to_lookup = calendar.selectExpr(
        "venue", "number - 1 AS last", "snapshot_day AS valid_to"
    )
    snapshot_count = (F.col("last") - F.col("first") + 1).cast("bigint")
    updated_periods = (
        merged_ranges.join(F.broadcast(valid_from_lookup), ["venue", "first"])
        .join(F.broadcast(valid_to_lookup), ["venue", "last"], "left")
        .select(
            "venue",
            "symbol",
            "valid_from",
            "key_name",
            "valid_to",
            snapshot_count.alias("snapshots"),
        )
    )
    return updated_periods, calendar.select("venue", "snapshot_day")


def _number_snapshots(applied_snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Assign each snapshot a `number` in date order per venue, and mark those already applied as `known`."""
    snapshots = applied_snapshots.withColumn("known", F.lit(True)).unionByName(
        listings.select("venue", "snapshot_day", F.lit(False).alias("known"))
    )
    snapshot_number = F.row_number().over(
        Window.partitionBy("venue").orderBy("snapshot_day")
    )
    calendar = snapshots.groupBy("venue", "snapshot_day").agg(
        F.bool_or("known").alias("known")
    )
    return materialize(calendar.withColumn("number", snapshot_number))


def _periods_to_snapshot_ranges(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Convert periods to ranges of snapshot numbers, splitting them wherever a new snapshot falls inside."""
    known_snapshots = calendar.filter("known").selectExpr(
        "venue", "number AS known_from", "number AS known_to"
    )
    known_ranges = merge_intervals(
        known_snapshots, ["venue"], "known_from", "known_to", 1
    )
    valid_from_lookup = calendar.selectExpr(
        "venue", "snapshot_day AS valid_from", "number AS first"
    )
    valid_to_lookup = calendar.selectExpr(
        "venue", "snapshot_day AS valid_to", "number - 1 AS last"
    )
    return (
        periods.join(F.broadcast(valid_from_lookup), ["venue", "valid_from"])
        .join(F.broadcast(valid_to_lookup), ["venue", "valid_to"], "left")
        .join(F.broadcast(known_ranges), "venue")
        .select(
            *_SYMBOL_KEY,
            F.greatest("first", "known_from").alias("first"),
            F.least("last", "known_to").alias("last")
        )
        .filter("first <= last")
    )
