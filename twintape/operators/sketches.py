"""Approximate aggregations using mergeable sketches. Each task shuffles a small summary regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.functions.columns import explode_with_total
from twintape.functions.times import month_label, session_day
from twintape.operators.reshape import unpivot_by_field
from twintape.operators.scoring import with_deviations
from twintape.settings import DEFAULT_RULES, Rules

# 2**17 HyperLogLog registers give a standard error of 0.3%.
_HLL_PRECISION_BITS = 17
# Tracking this many pairs bounds each count's error at 0.04% of the venue's rows.
_MAX_TRACKED_PAIRS = 10_000


def estimate_deviation_quantiles(aligned_df: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 of deviations across all pairs, per field and month and over 'all' months."""
    return (
        unpivot_by_field(
            with_deviations(aligned_df).withColumn("month", month_label("day")),
            ["month"],
            dev="dev_{}",
        )
        .filter(F.isnotnull("dev"))
        .withColumn("month", explode_with_total("month"))
        .groupBy("field", "month")
        .agg(
            F.count("*").alias("n"),
            *_approx_percentiles("dev", [50, 95, 99], rank_error=0.0002),
        )
    )


def estimate_trade_size_quantiles(trades_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive trade sizes per venue and pair."""
    percentile_aggs = _approx_percentiles("qty", [50, 90, 99], rank_error=0.001)
    return (
        trades_df.filter("qty > 0")
        .groupBy("venue", "key_name")
        .agg(
            F.count("*").alias("trades"),
            *percentile_aggs,
            F.max("qty").alias("max_qty"),
        )
    )


def estimate_distinct_counts(
    raw_trades_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows and estimate distinct trades and pairs, per venue and session day and over 'all' days."""
    daily_sketches_df = (
        raw_trades_df.filter(F.isnotnull("ts"))
        .groupBy("venue", session_day("ts", rules.session_hour).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(
                F.xxhash64("key_name", "trade_id"), _HLL_PRECISION_BITS
            ).alias("trades"),
            F.hll_sketch_agg(F.xxhash64("key_name"), _HLL_PRECISION_BITS).alias(
                "pairs"
            ),
        )
    )
    return (
        daily_sketches_df.withColumn(
            "period", explode_with_total(F.col("day").cast("string"))
        )
        .groupBy("venue", "period")
        .agg(
            F.sum("rows").alias("landed_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("distinct_trades"),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("active_pairs"),
        )
    )


def find_frequent_pairs(raw_df: DataFrame) -> DataFrame:
    """Find pairs that account for at least 1% of their venue's rows, using a frequent-items sketch.

    The cutoff is set below 1% by more than the sketch's error bound to avoid false negatives.
    """
    cutoff_share = 0.009
    top_pairs = F.expr(
        f"approx_top_k(key_name, {round(2 / cutoff_share)}, {_MAX_TRACKED_PAIRS})"
    )
    venue_stats_df = raw_df.groupBy("venue").agg(
        top_pairs.alias("leaders"), F.count("*").alias("venue_rows")
    )
    pairs_df = venue_stats_df.select(
        "venue", F.inline("leaders").alias("key_name", "estimated_rows"), "venue_rows"
    )
    return pairs_df.filter(
        F.col("estimated_rows") >= cutoff_share * F.col("venue_rows")
    )


def _approx_percentiles(
    column: str, percentiles: Sequence[int], rank_error: float
) -> list[Column]:
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
