"""Repair the target venue's outlier prices and audit the results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.candles import is_inconsistent
from twintape.functions.symbols import is_venue
from twintape.operators.align import align
from twintape.operators.resample import aggregate_session_candles, trim_head
from twintape.operators.reshape import unpivot_by_field
from twintape.operators.scoring import score
from twintape.settings import (
    DEFAULT_RULES,
    PAIRED_OHLCV_COLUMNS,
    PRICE_COLUMNS,
    OHLCV_COLUMNS,
    VENUES,
    Rules,
)


def filter_by_min_history(
    aligned_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep only pairs with more than `rules.min_history` rows."""
    counted_df = aligned_df.withColumn(
        "history", F.count("*").over(Window.partitionBy("key_name"))
    )
    return counted_df.filter(F.col("history") > rules.min_history).drop("history")


def repair_prices(aligned_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Repair flagged target prices for every pair with enough history, and trim each pair's first days.

    A flagged open is replaced with the previous row's original close, and a flagged close with the next
    row's repaired open, or null if there is no such row. A flagged high or low is replaced with the anchor's
    only if that narrows the range. Anchor values, volumes and unflagged prices never change.
    """
    return _repair_with_audit_columns(aligned_df, rules).select(
        "key_name", "day", *PAIRED_OHLCV_COLUMNS
    )


def reconcile(bars_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build repaired daily candles from both venues' bars, which must be deduplicated and have a `venue` column."""
    anchor_df, target_df = (
        bars_df.filter(is_venue(venue)).select("key_name", "ts", *OHLCV_COLUMNS)
        for venue in VENUES
    )
    return repair_prices(
        align(aggregate_session_candles(anchor_df, rules), target_df), rules
    )


def get_repairable_pairs(bars_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the pairs eligible for `reconcile`, which needs an anchor bar and one target bar per aligned day."""
    anchor_count, target_count = (F.count_if(is_venue(venue)) for venue in VENUES)
    has_enough_bars = (anchor_count > 0) & (target_count > rules.min_history)
    return (
        bars_df.groupBy("key_name")
        .agg(has_enough_bars.alias("enough"))
        .filter("enough")
        .select("key_name")
    )


def audit_repairs(aligned_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each target price before and after repair, with the anchor price, z-score and outcome."""
    unpivoted_df = unpivot_by_field(
        _repair_with_audit_columns(aligned_df, rules),
        ["key_name", "day"],
        before_value="before_{}",
        after_value="{}_target",
        anchor_value="{}_anchor",
        z="z_{}",
        flagged="flagged_{}",
    )
    outcome = (
        F.when(~F.col("flagged"), "unflagged")
        .when(F.isnull("after_value"), "nulled")
        .when(F.col("after_value") == F.col("before_value"), "kept")
        .otherwise("replaced")
    )
    return unpivoted_df.withColumn("outcome", outcome).drop("flagged")


def find_repair_side_effects(
    aligned_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per repaired candle and remaining `issue`.

    'spread': a flagged close propagated to this open. 'nulled': a flagged open or close had no
    adjacent value to replace it. 'flag_kept': a flagged price is unchanged. 'outside_range': the open
    or close is outside the high-low range.
    """

    def is_unrepaired(field: str) -> Column:
        return _is_flagged(field) & (_target(field) == F.col(f"before_{field}"))

    def is_nulled(field: str) -> Column:
        return _is_flagged(field) & _target(field).isNull()

    issues = F.array(
        F.when(_is_flagged("open") & F.col("after_flagged_close"), "spread"),
        F.when(is_nulled("open") | is_nulled("close"), "nulled"),
        F.when(
            is_unrepaired("open")
            | is_unrepaired("high")
            | is_unrepaired("low")
            | is_unrepaired("close"),
            "flag_kept",
        ),
        F.when(is_inconsistent("_target"), "outside_range"),
    )
    return (
        _repair_with_audit_columns(aligned_df, rules)
        .select(
            "key_name",
            "day",
            F.explode(issues).alias("issue"),
            *map(_target, PRICE_COLUMNS),
        )
        .filter(F.isnotnull("issue"))
    )


def _repair_with_audit_columns(aligned_df: DataFrame, rules: Rules) -> DataFrame:
    """Repair and trim rows, retaining their scores and their original prices as `before_<field>`."""
    day_window = Window.partitionBy("key_name").orderBy("day")
    # If the next open is also flagged, it is repaired from this close, so this close stays unchanged.
    next_open = F.when(
        F.lead("flagged_open").over(day_window), _target("close")
    ).otherwise(F.lead("open_target").over(day_window))
    replacements = {
        "open": F.lag("close_target").over(day_window),
        "high": F.least("high_target", "high_anchor"),
        "low": F.greatest("low_target", "low_anchor"),
        "close": next_open,
    }
    updates = {"after_flagged_close": F.lag("flagged_close").over(day_window)}
    for field, replacement in replacements.items():
        updates[f"before_{field}"] = _target(field)
        updates[f"{field}_target"] = F.when(_is_flagged(field), replacement).otherwise(
            _target(field)
        )
    scored_df = filter_by_min_history(score(aligned_df, rules), rules)
    return trim_head(scored_df.withColumns(updates), rules.trim)


def _is_flagged(field: str) -> Column:
    return F.col(f"flagged_{field}")


def _target(field: str) -> Column:
    return F.col(f"{field}_target")
