"""Score, repair and diagnose discrepancies between the venues' archived candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twintape.operators import blame, diagnosis, iterative, repair, scoring, sketches
from twintape.operators.resample import trim_head
from twintape.plans.candles import align_venues
from twintape.plans.inputs import read_daily_candles
from twintape.settings import DEFAULT_RULES, VENUES, Rules
from twintape.sources.bars import read_bars
from twintape.sources.reviews import read_verdicts


def deviation_stats(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the cross-venue deviation statistics used as the baseline for z-scores.

    One row per pair and price field, with the number of deviations, their mean and their sample standard
    deviation. Short histories are included, and no repairs are applied first.
    """
    return scoring.summarize_deviations(align_venues(spark, data_dir, rules=rules))


def deviation_zscores(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the z-score of each cross-venue price deviation, and flag those beyond the threshold.

    One row per pair, day and field. The score is null where a price is missing or the pair's deviations have zero
    variance. A sample z-score can't exceed 7.5 with fewer than 59 days, so short histories are never flagged.
    """
    return scoring.unpivot_scores(_load_scored_candles(spark, data_dir, rules))


def approx_deviation_quantiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate deviation quantiles across all pairs to monitor distribution drift.

    One row per price field and month, and one for the month 'all', with the exact count and estimates of the
    50th, 95th and 99th percentile.
    """
    return sketches.estimate_deviation_quantiles(
        align_venues(spark, data_dir, rules=rules)
    )


def robust_deviation_flags(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect outliers using the median and median absolute deviation, as a cross-check on the z-score.

    A few large spikes inflate the standard deviation and mask smaller ones, but barely affect the median. One row
    per anomalous pair, day and field; `flagged_by_zscore` indicates whether the standard z-score also flagged it.
    """
    return scoring.find_robust_outliers(
        _load_scored_candles(spark, data_dir, rules), rules
    )


def trailing_deviation_flags(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect outliers over a trailing window, to avoid look-ahead bias in backtests.

    Each deviation is scored against the preceding 366 calendar days, which must have at least 59 values. One row
    per anomalous pair, day and field; `flagged_in_hindsight` is the flag computed over the full history.
    """
    return scoring.find_trailing_outliers(
        _load_scored_candles(spark, data_dir, rules), rules
    )


def iterative_outlier_peeling(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Remove outliers iteratively, since each removal can expose smaller ones.

    One row per removed pair, day and field, with the `round_no` that removed it and its score at that point.
    The first iteration removes exactly what `deviation_zscores` flags.
    """
    return iterative.remove_outliers_iteratively(
        align_venues(spark, data_dir, rules=rules), rules
    )


def repair_anomalies(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return both venues' archived daily candles, with the target's flagged prices repaired.

    One row per pair and day, for pairs with enough shared history, with their first days trimmed. See
    `twintape.operators.repair.repair_prices` for the repair rules.
    """
    return repair.repair_prices(align_venues(spark, data_dir, rules=rules), rules)


def repair_until_stable(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    max_passes: int = 20,
) -> DataFrame:
    """Repeat the repair until it converges, since repairing the largest spikes exposes smaller ones.

    Covers the same rows as `repair_anomalies`. Each pair stops when a pass changes nothing, or after `max_passes`.
    `passes` counts the passes that changed the pair.
    """
    return iterative.repair_until_converged(
        align_venues(spark, data_dir, rules=rules), rules, max_passes
    )


def repair_audit(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return an audit trail of the repairs for analyst review.

    One row per repaired pair, day and field, with the target's old and new price, the anchor's price and the
    score. `outcome` is 'unflagged', or for a flagged price 'replaced', 'kept' or 'nulled'.
    """
    return repair.audit_repairs(align_venues(spark, data_dir, rules=rules), rules)


def repair_side_effects(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find candles with data quality issues after the repair.

    One row per pair, day and `issue`, with the repaired target prices. The issues are described in
    `twintape.operators.repair.find_repair_side_effects`.
    """
    return repair.find_repair_side_effects(
        align_venues(spark, data_dir, rules=rules), rules
    )


def outlier_blame(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Attribute each flagged price to the venue that spiked, which the deviation alone can't identify.

    One row per flagged pair, day and field. `baseline` is the median of both venues' prices in the three rows
    on either side, and `blamed` is the venue further from it, or 'unclear'.
    """
    return blame.attribute_anomalies(_load_scored_candles(spark, data_dir, rules))


def repair_by_blame(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Repair only the anomalies attributed to the target, using the anchor's prices.

    Covers the same rows as `repair_anomalies`, but never nulls a price, propagates a spike to the next day
    or overwrites a valid target price because the anchor spiked.
    """
    scored = repair.filter_by_min_history(
        _load_scored_candles(spark, data_dir, rules), rules
    )
    return trim_head(blame.repair_attributed_anomalies(scored), rules.trim)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    thresholds: Sequence[float] = (3.0, 4.0, 5.0, 6.0, 7.5, 10.0),
) -> DataFrame:
    """Evaluate candidate thresholds against the analysts' labels, for threshold tuning.

    One row per threshold, with counts of flagged values, days and pairs, true positives (`caught`), false
    negatives (`missed`), and false positives on days labelled valid (`false_alarms`).
    """
    return diagnosis.sweep_thresholds(
        _load_scored_candles(spark, data_dir, rules),
        read_verdicts(spark, data_dir),
        thresholds,
    )


def venue_incident_days(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the pairs with data issues per day. A high `affected_share` indicates an outage, not a bad pair.

    One row per day, counting the pairs that were active, flagged, missing anchor bars, and missing a target bar.
    """
    return diagnosis.count_daily_incidents(
        *read_daily_candles(spark, data_dir, rules), rules
    )


def session_offset_detection(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate the session start hour against the data, since a wrong offset causes deviations every day.

    One row per pair and candidate start hour, with the resulting median deviation between the close prices.
    `is_best` marks each pair's best fit.
    """
    return diagnosis.evaluate_session_offsets(
        *(read_bars(spark, data_dir, venue, rules) for venue in VENUES)
    )


def _load_scored_candles(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return scoring.score(align_venues(spark, data_dir, rules=rules), rules)
