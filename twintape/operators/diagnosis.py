"""Diagnostics for detecting venue-wide incidents and validating the anomaly threshold and session offset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.numbers import positive_or_null, relative_deviation
from twintape.functions.times import date_of
from twintape.operators.align import join_venues, round_candle_values
from twintape.operators.resample import (
    to_date_keyed,
    fill_missing_days,
    to_timestamp_keyed,
)
from twintape.operators.scoring import is_any_flagged, score
from twintape.settings import ANCHOR, DEFAULT_RULES, PRICE_COLUMNS, Rules


def sweep_thresholds(
    scored: DataFrame, labels: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Return one row per threshold with its flag counts, evaluated against the analysts' labels."""
    abs_z_scores = [F.abs(f"z_{field}") for field in PRICE_COLUMNS]
    candidate_days = (
        scored.select("key_name", "day", F.array(*abs_z_scores).alias("sizes"))
        .join(labels, ["key_name", "day"], "left")
        .filter((F.array_max("sizes") > min(thresholds)) | F.col("is_bad"))
    )
    exploded_thresholds = F.explode(
        F.lit([float(threshold) for threshold in thresholds])
    ).alias("threshold")
    flag_count = F.array_size(
        F.filter("sizes", lambda abs_z: abs_z > F.col("threshold"))
    )
    predictions = candidate_days.select("*", exploded_thresholds).withColumn(
        "flags", flag_count
    )
    # A placeholder row keeps each threshold in the result even if nothing is flagged or labelled.
    placeholders = scored.sparkSession.range(1).select(
        exploded_thresholds, F.lit(0).alias("flags")
    )

    is_flagged = F.col("flags") > 0
    is_bad = F.col("is_bad")
    return (
        predictions.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.sum("flags").alias("flagged_values"),
            F.count_if(is_flagged).alias("flagged_days"),
            F.count_distinct(F.when(is_flagged, F.col("key_name"))).alias(
                "flagged_pairs"
            ),
            F.count_if(is_flagged & is_bad).alias("caught"),
            F.count_if(is_flagged & ~is_bad).alias("false_alarms"),
            F.count_if(~is_flagged & is_bad).alias("missed"),
        )
    )


def count_daily_incidents(
    sessions: DataFrame, target: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the live pairs that are flagged or missing on each day. High counts suggest a venue-wide incident.

    A pair is live between the first and last days on which both venues have data for it.
    """
    aligned = to_date_keyed(
        join_venues(to_timestamp_keyed(fill_missing_days(sessions)), target)
    )
    is_matched = F.col("found_in") == "both"
    matched_day = F.when(is_matched, F.col("day"))
    pair_window = Window.partitionBy("key_name")
    is_live = F.col("day").between(
        F.min(matched_day).over(pair_window), F.max(matched_day).over(pair_window)
    )
    is_flagged = is_any_flagged()
    anchor_missing = F.col("bars") == 0
    target_missing = ~is_matched
    return (
        score(round_candle_values(aligned), rules)
        .withColumn("live", is_live)
        .filter("live")
        .groupBy("day")
        .agg(
            F.count("*").alias("live_pairs"),
            F.count_if(is_flagged).alias("flagged_pairs"),
            F.count_if(anchor_missing).alias("anchor_missing"),
            F.count_if(target_missing).alias("target_missing"),
            (
                F.count_if(is_flagged | anchor_missing | target_missing) / F.count("*")
            ).alias("affected_share"),
        )
    )


def evaluate_session_offsets(anchor_bars: DataFrame, target: DataFrame) -> DataFrame:
    """Evaluate each anchor bar start hour as a candidate offset for the target's daily session.

    Returns the median deviation between the venues' closes per pair and offset. `is_best` marks the
    offset with the lowest deviation, which identifies the target's actual session start.
    """
    offsets = range(0, 24, ANCHOR.bar_hours)
    # For any offset, a bar belongs to the session of either its own date or the previous date.
    days_back = F.col("days_back")
    session_bars = (
        anchor_bars.filter(F.isnotnull("close"))
        .select("key_name", "ts", "close", F.explode(F.lit([0, 1])).alias("days_back"))
        .withColumns(
            {
                "day": F.date_sub(date_of("ts"), days_back),
                "hour": F.hour("ts") + 24 * days_back,
            }
        )
    )
    hour = F.col("hour")
    closes = [
        F.max_by("close", F.when(hour.between(offset, offset + 23), F.col("ts"))).alias(
            f"close_{offset}"
        )
        for offset in offsets
    ]
    daily_closes = (
        session_bars.groupBy("key_name", "day")
        .agg(*closes)
        .join(to_date_keyed(target), ["key_name", "day"])
    )

    def summarize_offset(offset: int) -> Column:
        deviation = relative_deviation(
            positive_or_null(f"close_{offset}"), positive_or_null("close")
        )
        summary = [
            F.count(deviation).alias("days"),
            F.median(deviation).alias("median_dev"),
        ]
        return F.struct(F.lit(offset).alias("offset_hours"), *summary)

    pair_stats = daily_closes.groupBy("key_name").agg(
        F.array(*map(summarize_offset, offsets)).alias("fits")
    )
    offset_stats = pair_stats.select("key_name", F.inline("fits")).filter("days > 0")
    rank_window = Window.partitionBy("key_name").orderBy("median_dev", "offset_hours")
    return offset_stats.withColumn("is_best", F.row_number().over(rank_window) == 1)
