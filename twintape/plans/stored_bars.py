"""Bar tables holding both venues. Each row records its last `change` and the `merge_no` that made it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.operators.reshape import union_venues
from twintape.settings import BAR_KEY, OHLCV_COLUMNS, VENUES, Rules
from twintape.sources.bars import get_latest_page_bars, read_bars
from twintape.storage.scratch import ScratchTables, is_broadcastable
from twintape.storage.table import Partitioning, Table


def get_or_create_bar_table(
    spark: SparkSession,
    data_dir: str,
    path: str,
    rules: Rules,
    *partitioning: Partitioning
) -> Table:
    """Return the bar table at `path`, initialising it from the archives if it does not exist."""
    bars_table = Table(spark, path, *partitioning)
    if not bars_table.exists():
        archived_df = union_venues(
            *(read_bars(spark, data_dir, venue, rules) for venue in VENUES)
        )
        bars_table.overwrite(
            archived_df.withColumns({"change": F.lit("inserted"), "merge_no": F.lit(0)})
        )
    return bars_table


def parse_landed_bars(pages_df: DataFrame, rules: Rules) -> DataFrame:
    """Parse both venues' candle pages and return the latest record for each bar."""
    return union_venues(
        *(get_latest_page_bars(pages_df, venue, rules) for venue in VENUES)
    ).drop("page_id")


def upsert_bars(bars_table: Table, landed_df: DataFrame) -> Column:
    """Upsert the materialized `landed_df` into the table. Inserts are appended; only updates rewrite a partition.

    Returns a column expression over the table with this merge's change type: 'inserted', 'updated' or 'kept'.
    """
    merge_no = bars_table.version()
    with ScratchTables() as scratch:
        stored_df = _prune_to_landed_range(
            bars_table.read(like=landed_df), landed_df, scratch
        )
        changes_df = scratch.store(
            _detect_changes(landed_df, stored_df).withColumn(
                "merge_no", F.lit(merge_no)
            )
        )
        updated_keys_df = changes_df.filter("change = 'updated'").select(*BAR_KEY)
        if not updated_keys_df.isEmpty():
            bars_table.replace(updated_keys_df, changes_df)
        elif not changes_df.isEmpty():
            bars_table.append(changes_df)
    return (
        F.when(F.col("merge_no") == merge_no, F.col("change"))
        .otherwise("kept")
        .alias("change")
    )


def _prune_to_landed_range(
    stored_df: DataFrame, landed_df: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Filter stored bars to each venue and pair's landed time range, if a broadcast join can avoid a shuffle."""
    join_keys = ["venue", "key_name"]
    ranges_df = scratch.store(
        landed_df.groupBy(*join_keys).agg(
            F.min("ts").alias("since"), F.max("ts").alias("until")
        )
    )
    return (
        stored_df.join(F.broadcast(ranges_df), join_keys).filter(
            "ts BETWEEN since AND until"
        )
        if is_broadcastable(ranges_df)
        else stored_df
    )


def _detect_changes(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the landed bars that are new or differ from the stored ones, with their `change` type."""
    stored_df = stored_df.select(*BAR_KEY, F.struct(*OHLCV_COLUMNS).alias("stored"))
    changes_df = landed_df.join(stored_df, list(BAR_KEY), "left").filter(
        ~F.struct(*OHLCV_COLUMNS).eqNullSafe(F.col("stored"))
    )
    return changes_df.withColumn(
        "change", F.when(F.isnull("stored"), "inserted").otherwise("updated")
    ).drop("stored")
