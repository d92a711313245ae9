"""Attribute flagged price anomalies to a venue and repair those attributed to the target."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.operators.reshape import unpivot_by_field
from twintape.operators.scoring import is_any_flagged
from twintape.settings import (
    ANCHOR,
    PAIRED_OHLCV_COLUMNS,
    PRICE_COLUMNS,
    TARGET,
    VENUES,
)

# Number of rows on each side of a price used to compute its baseline.
_BASELINE_NEIGHBOURS = 3
# Distances from the baseline are treated as equal if they differ by at most this fraction of the baseline.
_ATTRIBUTION_MARGIN = 1e-6


def attribute_anomalies(scored: DataFrame) -> DataFrame:
    """Attribute each flagged price to the venue further from the median of the neighbouring rows."""
    unpivoted = unpivot_by_field(
        _with_attribution(scored).filter(is_any_flagged()),
        ["key_name", "day"],
        anchor_value="{}_anchor",
        target_value="{}_target",
        baseline="baseline_{}",
        blamed="blamed_{}",
        flagged="flagged_{}",
    )
    return unpivoted.filter("flagged").drop("flagged")


def repair_attributed_anomalies(scored: DataFrame) -> DataFrame:
    """Replace anomalies attributed to the target with the anchor's prices, and count them in `replaced`.

    Replacements always come from the same day, so they never introduce nulls or propagate spikes. A repaired
    candle's high-low range is widened where needed to include its open and close.
    """
    target_anomaly_flags = {
        field: F.col(f"blamed_{field}") == TARGET.name for field in PRICE_COLUMNS
    }
    replacements = {
        f"{field}_target": F.when(is_anomaly, F.col(f"{field}_anchor")).otherwise(
            F.col(f"{field}_target")
        )
        for field, is_anomaly in target_anomaly_flags.items()
    }
    replacements["replaced"] = sum(
        is_anomaly.cast("int") for is_anomaly in target_anomaly_flags.values()
    )

    def widen_bound(bound_col: str, new_bound: Column) -> Column:
        return F.when(
            (F.col("replaced") > 0) & F.isnotnull(bound_col), new_bound
        ).otherwise(F.col(bound_col))

    bounds = {
        "high_target": widen_bound(
            "high_target", F.greatest("high_target", "open_target", "close_target")
        ),
        "low_target": widen_bound(
            "low_target", F.least("low_target", "open_target", "close_target")
        ),
    }
    repaired = _with_attribution(scored).withColumns(replacements).withColumns(bounds)
    return repaired.select("key_name", "day", *PAIRED_OHLCV_COLUMNS, "replaced")


def _with_attribution(scored: DataFrame) -> DataFrame:
    """Add `baseline_<field>` (flagged prices only) and `blamed_<field>` ('anchor', 'target' or 'unclear')."""
    pair_window = Window.partitionBy("key_name").orderBy("day")
    offsets = [
        offset
        for offset in range(-_BASELINE_NEIGHBOURS, _BASELINE_NEIGHBOURS + 1)
        if offset
    ]
    baselines, attributions = {}, {}
    for field in PRICE_COLUMNS:
        anchor_col = f"{field}_anchor"
        target_col = f"{field}_target"
        baseline = F.col(f"baseline_{field}")
        neighbour_prices = F.filter(
            F.concat(f"nearby.{anchor_col}", f"nearby.{target_col}"),
            lambda price: price > 0,
        )
        baselines[f"baseline_{field}"] = F.when(
            F.col(f"flagged_{field}"), _array_median(neighbour_prices)
        )
        distance_diff = F.abs(F.col(anchor_col) - baseline) - F.abs(
            F.col(target_col) - baseline
        )
        outlier_venue = F.when(distance_diff > 0, ANCHOR.name).otherwise(TARGET.name)
        attributions[f"blamed_{field}"] = F.when(
            F.abs(distance_diff) > _ATTRIBUTION_MARGIN * baseline, outlier_venue
        ).otherwise("unclear")
    return (
        scored.withColumn(
            "prices",
            F.struct(
                *(
                    f"{field}_{venue.name}"
                    for field in PRICE_COLUMNS
                    for venue in VENUES
                )
            ),
        )
        .withColumn(
            "nearby",
            F.array(*(F.lag("prices", offset).over(pair_window) for offset in offsets)),
        )
        .withColumns(baselines)
        .withColumns(attributions)
    )


def _array_median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    count = F.array_size(values)
    lower_idx = F.shiftright(count - 1, 1)
    upper_idx = F.shiftright(count, 1)
    return (F.get(sorted_values, lower_idx) + F.get(sorted_values, upper_idx)) / 2
