"""Per-key deduplication, top-N selection and row numbering for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.storage.scratch import materialize

_SALT_BUCKETS = 256


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts highest on the `order_by` columns.

    Using an aggregate lets Spark reduce duplicates map-side, before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("winner")
    )
    return latest_df.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by`, with their 1-based rank in `rank_col`.

    For small `n`, Spark's window group limit prunes each task's rows before the shuffle. Above its threshold,
    rows are first pruned within salted buckets, so a hot key's rows don't all go to one task.
    """

    def filter_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
    return filter_top_n(df, *keys)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per key, even for very large groups. `order_by` must have no ties within a key.

    A window would send all of a key's rows to one task. Instead, a global sort range-partitions the table
    evenly, and counts per key and partition give the offsets for each partition's row IDs. The sorted rows
    are materialized first, because partition boundaries are sampled and could change on recomputation.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    counts_df = sorted_df.groupBy(*keys, "slice").agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets_df = materialize(
        counts_df.select(
            *keys, "slice", (cumulative_count - F.col("last")).alias("shift")
        )
    )
    row_number = (F.col("position") + F.col("shift")).alias(output_col)
    return sorted_df.join(offsets_df, [*keys, "slice"]).select(*df.columns, row_number)
