"""Data quality checks on each venue's candles: invalid values, date gaps, flat prices and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.candles import is_complete, is_flat, is_inconsistent
from twintape.functions.symbols import is_venue
from twintape.functions.times import date_of, session_day
from twintape.operators.intervals import merge_intervals
from twintape.operators.resample import to_date_keyed
from twintape.operators.reshape import unpivot_by_venue
from twintape.settings import (
    ANCHOR,
    BAR_KEY,
    DEFAULT_RULES,
    PRICE_COLUMNS,
    TARGET,
    OHLCV_COLUMNS,
    VENUES,
    Rules,
)
from twintape.storage.scratch import materialize


def count_quality_issues(candles_df: DataFrame) -> DataFrame:
    """Return the date range and the number of candles with each quality issue, per venue and pair."""
    return candles_df.groupBy("venue", "key_name").agg(
        date_of(F.min("ts")).alias("first_day"),
        date_of(F.max("ts")).alias("last_day"),
        F.count("*").alias("candles"),
        F.count_if(~is_complete()).alias("missing_price"),
        F.count_if(F.least(*PRICE_COLUMNS) <= 0).alias("zero_price"),
        F.count_if(is_flat()).alias("flat"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
        F.count_if(is_inconsistent()).alias("inconsistent"),
    )


def get_covered_days(bars_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the venue, key_name and `day` of each anchor bar and each target bar with a midnight timestamp."""
    anchor_df = bars_df.filter(is_venue(ANCHOR)).withColumn(
        "day", session_day("ts", rules.session_hour)
    )
    target_df = to_date_keyed(bars_df.filter(is_venue(TARGET)))
    return anchor_df.select("venue", "key_name", "day").union(
        target_df.select("venue", "key_name", "day")
    )


def find_date_gaps(days_df: DataFrame) -> DataFrame:
    """Find date gaps within each venue's history of a pair, and count the missing days the other venue covers.

    `days_df` has the columns venue, key_name and day, and may contain duplicates.
    """
    presence_flags = [
        F.bool_or(is_venue(venue)).alias(f"on_{venue.name}") for venue in VENUES
    ]
    # Number the days covered by either venue: row numbers that one venue skips belong to the other.
    row_number = F.row_number().over(Window.partitionBy("key_name").orderBy("day"))
    numbered_df = (
        days_df.groupBy("key_name", "day")
        .agg(*presence_flags)
        .withColumn("either_no", row_number)
    )
    venue_days_df = unpivot_by_venue(
        numbered_df, ["key_name", "day", "either_no"], present="on_{}"
    ).filter("present")

    day_window = Window.partitionBy("key_name", "venue").orderBy("day")
    previous_day = F.lag("day").over(day_window)
    other_venue_days = F.col("either_no") - F.lag("either_no").over(day_window) - 1
    return venue_days_df.select(
        "venue",
        "key_name",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).cast("bigint").alias("days_missing"),
        other_venue_days.cast("bigint").alias("days_on_other_venue"),
    ).filter("days_missing > 0")


def find_flat_price_runs(target_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive days with a constant target price, with both venues' total volume."""
    flat_df = target_df.filter(is_flat()).select(
        "key_name", "ts", F.col("close").alias("price"), "volume"
    )
    anchor_df = sessions_df.select(
        "key_name", "ts", F.col("volume").alias("anchor_volume")
    )
    flat_days_df = to_date_keyed(flat_df.join(anchor_df, ["key_name", "ts"], "left"))
    runs_df = merge_intervals(
        flat_days_df.withColumns({"first_day": F.col("day"), "last_day": F.col("day")}),
        ["key_name", "price"],
        "first_day",
        "last_day",
        1,
        F.count("*").alias("days"),
        F.zeroifnull(F.sum("volume")).alias("volume_target"),
        F.zeroifnull(F.sum("anchor_volume")).alias("volume_anchor"),
    )
    return runs_df.filter("days > 1").select(
        "key_name",
        "first_day",
        "last_day",
        "days",
        "price",
        "volume_target",
        "volume_anchor",
    )


def summarize_duplicate_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Return each duplicated bar's row count, distinct version count, latest bar_id and superseded volume."""
    latest_bar_id = F.max(F.struct("page_no", "bar_id"))["bar_id"]
    counts_df = raw_bars_df.groupBy(*BAR_KEY).agg(
        F.count("*").alias("copies"), latest_bar_id.alias("winning_bar_id")
    )
    duplicates_df = materialize(counts_df.filter("copies > 1"))
    superseded_volume = F.sum(
        F.when(F.col("bar_id") != F.col("winning_bar_id"), F.col("volume"))
    )
    return (
        raw_bars_df.join(duplicates_df, list(BAR_KEY))
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*OHLCV_COLUMNS)).alias("versions"),
            F.max("winning_bar_id").alias("winning_bar_id"),
            F.zeroifnull(superseded_volume).alias("surplus_volume"),
        )
    )
