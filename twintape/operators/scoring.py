"""Score price deviations between venues and flag outliers.

A *scored* row is an aligned row with `dev_<field>`, `z_<field>` and `flagged_<field>` for each of open,
high, low and close. Volume is never scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.columns import null_as_false
from twintape.functions.numbers import relative_deviation, has_multiple_values
from twintape.operators.reshape import unpivot_by_field
from twintape.settings import DEFAULT_RULES, PAIRED_OHLCV_COLUMNS, PRICE_COLUMNS, Rules
from twintape.storage.scratch import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STD = 1.4826
# Well above the relative floating-point error that a running sum can accumulate over any daily history.
_ROUNDING_TOLERANCE = 1e-9


def with_deviations(aligned_df: DataFrame) -> DataFrame:
    """Add `dev_<field>`: the absolute difference between the venues' prices relative to their mean."""
    return aligned_df.withColumns(
        {
            f"dev_{field}": relative_deviation(f"{field}_anchor", f"{field}_target")
            for field in PRICE_COLUMNS
        }
    )


def score(aligned_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add z-scores and outlier flags, using the mean and sample standard deviation of each pair's full history."""
    pair_window = Window.partitionBy("key_name")
    z_scores, flags = {}, {}
    for field in PRICE_COLUMNS:
        dev = F.col(f"dev_{field}")
        z_scores[f"z_{field}"] = F.try_divide(
            dev - F.avg(dev).over(pair_window), F.stddev_samp(dev).over(pair_window)
        )
        flags[f"flagged_{field}"] = null_as_false(F.abs(f"z_{field}") > rules.threshold)
    return with_deviations(aligned_df).withColumns(z_scores).withColumns(flags)


def is_any_flagged() -> Column:
    """Return whether any price in a scored row is flagged."""
    return F.greatest(*(f"flagged_{field}" for field in PRICE_COLUMNS))


def unpivot_scores(scored_df: DataFrame) -> DataFrame:
    """Unpivot scores to one row per pair, day and field, with `dev`, `z` and `flagged` columns."""
    return unpivot_by_field(
        scored_df, ["key_name", "day"], dev="dev_{}", z="z_{}", flagged="flagged_{}"
    )


def summarize_deviations(aligned_df: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of the deviations per pair and field."""
    std_dev = F.when(has_multiple_values("dev"), F.stddev_samp("dev")).when(
        F.count("dev") > 1, 0.0
    )
    return (
        unpivot_by_field(with_deviations(aligned_df), ["key_name"], dev="dev_{}")
        .groupBy("key_name", "field")
        .agg(
            F.count("dev").alias("n"),
            F.avg("dev").alias("mean_dev"),
            std_dev.alias("std_dev"),
        )
    )


def find_robust_outliers(
    scored_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find outlier deviations by robust z-score, which uses the median and MAD to resist outlier masking."""
    pair_window = Window.partitionBy("key_name")
    median_exprs = {
        f"median_{field}": F.median(f"dev_{field}").over(pair_window)
        for field in PRICE_COLUMNS
    }
    mad_exprs = {
        f"mad_{field}": F.median(
            F.abs(F.col(f"dev_{field}") - F.col(f"median_{field}"))
        ).over(pair_window)
        for field in PRICE_COLUMNS
    }
    unpivoted_df = unpivot_by_field(
        scored_df.withColumns(median_exprs).withColumns(mad_exprs),
        ["key_name", "day"],
        dev="dev_{}",
        median_dev="median_{}",
        mad="mad_{}",
        flagged_by_zscore="flagged_{}",
    )
    robust_z = F.try_divide(
        F.col("dev") - F.col("median_dev"), _MAD_TO_STD * F.col("mad")
    )
    return unpivoted_df.select(
        "key_name",
        "day",
        "field",
        "dev",
        "median_dev",
        "mad",
        robust_z.alias("robust_z"),
        "flagged_by_zscore",
    ).filter(F.abs("robust_z") > rules.threshold)


def find_trailing_outliers(
    scored_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    lookback_days: int = 366,
    min_samples: int = 59,
) -> DataFrame:
    """Find outlier deviations relative to the preceding `lookback_days`, without look-ahead.

    Spark would recompute a sliding window frame for every row. Instead, running sums select a small set
    of candidates in one pass, and exact z-scores are computed only for those.
    """
    scored_df = materialize(scored_df.drop(*PAIRED_OHLCV_COLUMNS))
    deviations_df = unpivot_scores(scored_df).filter(F.isnotnull("dev"))
    candidates_df = _find_trailing_candidates(
        deviations_df, rules.threshold, lookback_days, min_samples
    )
    history_df = scored_df.select(
        "key_name",
        F.col("day").alias("then"),
        *(f"dev_{field}" for field in PRICE_COLUMNS),
    )
    past_dev = F.coalesce(
        *(
            F.when(F.col("field") == field, F.col(f"dev_{field}"))
            for field in PRICE_COLUMNS
        )
    )
    z_score = F.when(
        has_multiple_values("past"),
        F.try_divide(F.col("dev") - F.avg("past"), F.stddev_samp("past")),
    )
    return (
        candidates_df.join(history_df, "key_name")
        .filter(F.datediff("day", "then").between(1, lookback_days))
        .withColumn("past", past_dev)
        .groupBy("key_name", "day", "field", "dev")
        .agg(
            F.count("past").alias("n"),
            z_score.alias("z"),
            F.bool_or("flagged").alias("flagged_in_hindsight"),
        )
        .filter(F.abs("z") > rules.threshold)
    )


def _find_trailing_candidates(
    df: DataFrame, threshold: float, lookback_days: int, min_samples: int
) -> DataFrame:
    """Return every deviation whose trailing z-score could exceed the threshold, allowing for rounding error."""
    day_window = Window.partitionBy("key_name", "field").orderBy(F.unix_date("day"))
    preceding_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = day_window.rangeBetween(
        Window.unboundedPreceding, -lookback_days - 1
    )
    dev = F.col("dev")

    def trailing_sum(expr: Column) -> Column:
        return F.sum(expr).over(preceding_window) - F.zeroifnull(
            F.sum(expr).over(expired_window)
        )

    trailing_sums = {
        "n": trailing_sum(F.lit(1)),
        "changes": trailing_sum(F.col("changed").cast("int")),
        "total": trailing_sum(dev),
        "squares_at_least": trailing_sum(dev * dev)
        - _ROUNDING_TOLERANCE * F.sum(dev * dev).over(preceding_window),
    }
    n, total = F.col("n"), F.col("total")
    mean = F.try_divide(total, n)
    min_variance = F.try_divide(F.col("squares_at_least") - total * mean, n - 1)
    return (
        df.withColumn("changed", dev != F.lag(dev).over(day_window))
        .withColumns(trailing_sums)
        .filter(
            (n >= min_samples)
            & (F.col("changes") > 0)
            & (F.pow(dev - mean, 2) > threshold**2 * min_variance)
        )
        .select("key_name", "day", "field", "dev", "flagged")
    )
