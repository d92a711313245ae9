"""Rescore each pair iteratively to detect outliers masked by larger ones.

Pairs are independent and converge after different numbers of passes. Each pair's daily history is therefore
shuffled once and the loop runs on arrays within the task, which avoids one Spark job per pass.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twintape.operators.repair import filter_by_min_history
from twintape.operators.scoring import with_deviations
from twintape.settings import DEFAULT_RULES, PRICE_COLUMNS, Rules


def remove_outliers_iteratively(
    aligned: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Remove the flagged deviations and rescore the rest until none is flagged.

    Returns one row per removed deviation, with the pass that removed it (`round_no`) and its `z` in that pass.
    """

    def find_pair_outliers(history: pa.Table) -> pa.Table:
        deviations = _to_price_matrix(history, "dev_{}")
        removal_pass, scores = _remove_outliers(deviations, rules.threshold)
        field_idx, day_idx = np.nonzero(removal_pass)
        return pa.table(
            {
                "key_name": history["key_name"].take(day_idx),
                "day": history["day"].take(day_idx),
                "field": pa.array(PRICE_COLUMNS).take(field_idx),
                "dev": deviations[field_idx, day_idx],
                "round_no": removal_pass[field_idx, day_idx],
                "z": scores[field_idx, day_idx],
            }
        )

    histories = with_deviations(aligned).select(
        "key_name", "day", *(f"dev_{field}" for field in PRICE_COLUMNS)
    )
    schema = (
        "key_name string, day date, field string, dev double, round_no int, z double"
    )
    return histories.groupBy("key_name").applyInArrow(find_pair_outliers, schema)


def repair_until_converged(
    aligned: DataFrame, rules: Rules = DEFAULT_RULES, max_passes: int = 20
) -> DataFrame:
    """Score and repair each pair with enough history until convergence or `max_passes`, then trim it once.

    `passes` is the number of passes that changed at least one of the pair's prices.
    """

    def repair_pair(history: pa.Table) -> pa.Table:
        history = history.sort_by("day")
        anchor = _to_price_matrix(history, "{}_anchor")
        target = _to_price_matrix(history, "{}_target")
        passes = 0
        while passes < max_passes:
            repaired = _repair_once(anchor, target, rules.threshold)
            if np.array_equal(repaired, target, equal_nan=True):
                break
            target, passes = repaired, passes + 1
        columns = {name: history[name] for name in history.column_names}
        for field, prices in zip(PRICE_COLUMNS, target, strict=True):
            columns[f"{field}_target"] = pa.array(prices, mask=np.isnan(prices))
        columns["passes"] = np.full(len(history), passes, np.int32)
        return pa.table(columns).slice(rules.trim)

    schema = f"{aligned.schema.toDDL()}, passes int"
    return (
        filter_by_min_history(aligned, rules)
        .groupBy("key_name")
        .applyInArrow(repair_pair, schema)
    )


def _to_price_matrix(history: pa.Table, column_template: str) -> np.ndarray:
    """Return a matrix with one row per price field and one column per day, with nulls as NaN."""
    return np.stack(
        [history[column_template.format(field)].to_numpy() for field in PRICE_COLUMNS]
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)


def _z_scores(values: np.ndarray) -> np.ndarray:
    """Compute row-wise sample z-scores, ignoring NaN. Rows with fewer than two distinct values are all NaN."""
    count = np.sum(~np.isnan(values), axis=1, keepdims=True)
    # Subtract the minimum so that constant rows become exactly zero, with no floating-point error.
    values = values - np.fmin.reduce(values, axis=1, keepdims=True)
    centred = values - _safe_divide(np.nansum(values, axis=1, keepdims=True), count)
    variance = _safe_divide(np.nansum(centred**2, axis=1, keepdims=True), count - 1)
    return _safe_divide(centred, np.sqrt(variance))


def _remove_outliers(
    deviations: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pass that removes each deviation (0 if never removed) and its z-score in that pass."""
    removal_pass = np.zeros(deviations.shape, np.int32)
    scores = np.zeros(deviations.shape)
    for pass_no in itertools.count(1):
        z = _z_scores(np.where(removal_pass == 0, deviations, np.nan))
        is_flagged = np.abs(z) > threshold
        if not is_flagged.any():
            break
        removal_pass[is_flagged], scores[is_flagged] = pass_no, z[is_flagged]
    return removal_pass, scores


def _repair_once(
    anchor: np.ndarray, target: np.ndarray, threshold: float
) -> np.ndarray:
    """Apply one pass of the rules in `twintape.operators.repair.repair_prices`."""
    deviations = _safe_divide(2 * np.abs(anchor - target), anchor + target)
    open_flagged, high_flagged, low_flagged, close_flagged = (
        np.abs(_z_scores(deviations)) > threshold
    )
    opens, highs, lows, closes = target
    _, anchor_highs, anchor_lows, _ = anchor
    opens = np.where(open_flagged, np.append(np.nan, closes[:-1]), opens)
    closes = np.where(close_flagged, np.append(opens[1:], np.nan), closes)
    highs = np.where(high_flagged, np.minimum(highs, anchor_highs), highs)
    lows = np.where(low_flagged, np.maximum(lows, anchor_lows), lows)
    return np.stack([opens, highs, lows, closes])
