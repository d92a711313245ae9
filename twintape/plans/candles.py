"""Daily candles and data quality reports built from the bar archives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twintape.operators import quality
from twintape.operators.align import align, join_venues
from twintape.operators.resample import (
    fill_missing_days,
    resample_paired,
    aggregate_session_candles,
    to_timestamp_keyed,
)
from twintape.operators.reshape import union_venues
from twintape.plans.inputs import read_daily_candles
from twintape.settings import ANCHOR, DEFAULT_RULES, TARGET, VENUES, Rules
from twintape.sources.bars import read_bars, read_bar_records


def session_daily_candles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resample the anchor's bars to daily candles on the target's session boundaries, so the two can be compared.

    One row per pair and session day from its first bar to its last. `bars` counts the day's four-hour bars; a
    day without any has null prices and volume 0.
    """
    return fill_missing_days(
        aggregate_session_candles(read_bars(spark, data_dir, ANCHOR, rules), rules)
    )


def target_daily_candles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the target's archived bars, cast to numeric types and deduplicated.

    One row per pair and `ts`, which is midnight for a bar that starts in the session hour. `row_no` is the
    row number within each pair, ordered by `ts`.
    """
    row_number = F.row_number().over(Window.partitionBy("key_name").orderBy("ts"))
    return read_bars(spark, data_dir, TARGET, rules).withColumn(
        "row_no", row_number.cast("bigint")
    )


def align_venues(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the two venues' daily candles to produce the input for all scoring.

    One row per pair and day that the target has within the anchor's history, with both venues' OHLCV values
    rounded to eight decimal places.
    """
    return align(*read_daily_candles(spark, data_dir, rules))


def align_venues_outer(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Full outer join the venues' daily candles to show where their coverage differs.

    One row per pair and `ts` of either venue, unrounded. `found_in` is 'both', 'anchor' or 'target'.
    """
    anchor, target = read_daily_candles(spark, data_dir, rules)
    return join_venues(
        to_timestamp_keyed(fill_missing_days(anchor)).drop("bars"), target
    )


def resample_aligned(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resample both venues to weekly and monthly candles in one table for comparison.

    One row per pair, `width` and period, including empty periods. Weeks start on Monday, and no repairs are
    applied.
    """
    return resample_paired(
        join_venues(*read_daily_candles(spark, data_dir, rules)), ["week", "month"]
    )


def candle_quality_report(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report data quality metrics for each candle history, before any cross-venue comparison.

    One row per venue and pair, with its time range and the number of candles that have a missing or non-positive
    price, are flat, have no volume, or have a price outside their high-low range.
    """
    anchor, target = read_daily_candles(spark, data_dir, rules)
    return quality.count_quality_issues(
        union_venues(to_timestamp_keyed(fill_missing_days(anchor)).drop("bars"), target)
    )


def calendar_gaps(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the date gaps in each history. `gap_refetch_plan` turns them into backfill requests.

    One row per venue, pair and run of missing days between two days that are present, with the number of those
    days that the other venue covers.
    """
    bar_records = union_venues(
        *(read_bar_records(spark, data_dir, venue, rules) for venue in VENUES)
    )
    return quality.find_date_gaps(quality.get_covered_days(bar_records, rules))


def flat_candle_runs(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find runs of two or more consecutive days at a constant price in the target's feed.

    One row per pair and run, with both venues' volume over it. Volume on the anchor suggests a stale feed
    rather than an inactive market.
    """
    anchor, target = read_daily_candles(spark, data_dir, rules)
    return quality.find_flat_price_runs(target, anchor)


def bar_revisions(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report duplicate records in the bar archives.

    One row per duplicated bar from 1970 onwards. `versions` above 1 means that the venue revised the bar, and
    `surplus_volume` is the volume that a sum would overcount without deduplication.
    """
    bar_records = union_venues(
        *(read_bar_records(spark, data_dir, venue, rules) for venue in VENUES)
    )
    return quality.summarize_duplicate_bars(bar_records.filter(F.year("ts") >= 1970))
