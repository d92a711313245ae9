"""Merge overlapping or nearby intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column | int,
    *agg_exprs: Column
) -> DataFrame:
    """Merge each key's intervals into maximal runs, and evaluate `agg_exprs` over each run.

    An interval extends a run if it starts at most `max_gap` after the latest preceding end. All intervals for
    a key are processed in one task, so pre-aggregate events to one interval per day or time slot.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    latest_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", F.col(start_col) > latest_end + max_gap)
        .withColumn("run", F.count_if("after_gap").over(key_window))
        .groupBy(*keys, "run")
        .agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *agg_exprs
        )
        .drop("run")
    )
