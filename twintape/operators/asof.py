"""As-of join: match each row with the most recent row of another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.times import epoch_ms

# Time slot width as a multiple of the tolerance. Wider slots replicate fewer rows; narrower ones reduce skew.
_TOLERANCES_PER_SLOT = 10


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance_ms: int
) -> DataFrame:
    """Join each `left` row to the latest `right` row that is at most `tolerance_ms` before its `ts`.

    The `match` struct holds the matched row's columns except `keys` and `ts`, and `age_ms` holds its age.
    Both are null if there is no match. Timestamp ties resolve to the greatest row in column order.

    Both sides are aggregated to one row per key and millisecond, then partitioned into time slots, so the
    slot width bounds the work per task even for hot keys.
    """
    payload = F.struct(*(name for name in right.columns if name not in (*keys, "ts")))
    left_with_ms = left.withColumn("ms", epoch_ms("ts"))
    timeline = (
        right.select(*keys, epoch_ms("ts").alias("ms"), payload.alias("match"))
        .unionByName(
            left_with_ms.select(*keys, "ms", F.lit(True).alias("asked")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, "ms")
        .agg(F.max("match").alias("match"), F.bool_or("asked").alias("asked"))
    )

    ms = F.col("ms")
    slot_ms = _TOLERANCES_PER_SLOT * max(tolerance_ms, 1)
    row_slot = F.floor(ms / slot_ms)
    slots_within_tolerance = F.sequence(
        row_slot, F.floor((ms + tolerance_ms) / slot_ms)
    )
    running_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy("ms")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.last(
        F.when(F.isnotnull("match"), F.struct("ms", "match")), ignorenulls=True
    ).over(running_window)
    matches = (
        timeline.withColumn("slot", F.explode(slots_within_tolerance))
        .withColumn("latest", latest)
        .filter(F.col("asked") & (F.col("slot") == row_slot))
        .select(*keys, "ms", "latest.match", (ms - F.col("latest.ms")).alias("age_ms"))
        .filter(F.col("age_ms") <= tolerance_ms)
    )
    return left_with_ms.join(matches, [*keys, "ms"], "left").drop("ms")
