"""A classifier for bad target candles, trained on analyst labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.candles import is_inconsistent
from twintape.functions.columns import null_as_false
from twintape.functions.numbers import log_ratio
from twintape.models.linear import LinearModel, fit_classifier
from twintape.operators.scoring import with_deviations
from twintape.settings import ANCHOR, PRICE_COLUMNS, TARGET, Venue

# Typical deviation between venues caused by rounding and timing alone.
_BASELINE_DEVIATION = 0.005

# Used until both classes have labels. Larger deviations give higher scores.
_FALLBACK_MODEL = LinearModel(
    {
        "deviation": 1.0,
        "rarity": 1.0,
        "blame": 0.0,
        "unchecked": 0.0,
        "zero_price": 0.0,
        "inconsistent": 0.0,
    },
    intercept=-4.0,
)


def build_features(aligned: DataFrame) -> DataFrame:
    """Build non-null features for each pair and day.

    deviation: the largest of the four OHLC deviations.
    rarity: that deviation relative to the pair's median.
    blame: the target candle's range plus gaps, minus the anchor's.
    unchecked: no price could be compared.
    zero_price, inconsistent: data quality checks on the target candle alone.
    """
    max_deviation = F.col("largest")
    median_deviation = F.median("largest").over(Window.partitionBy("key_name"))
    metrics = (
        with_deviations(aligned)
        .withColumn(
            "largest", F.greatest(*(F.abs(f"dev_{field}") for field in PRICE_COLUMNS))
        )
        .withColumns(
            {
                "usual": median_deviation,
                "extra_roughness": _range_plus_gaps(TARGET) - _range_plus_gaps(ANCHOR),
            }
        )
    )
    features = {
        "deviation": F.log1p(max_deviation / _BASELINE_DEVIATION),
        "rarity": F.log1p(max_deviation / (F.col("usual") + _BASELINE_DEVIATION)),
        "blame": F.asinh(F.col("extra_roughness") / _BASELINE_DEVIATION),
        "unchecked": max_deviation.isNull(),
        "zero_price": null_as_false(
            F.least(*(f"{field}_target" for field in PRICE_COLUMNS)) <= 0
        ),
        "inconsistent": is_inconsistent("_target"),
    }
    return metrics.select(
        "key_name",
        "day",
        *(
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in features.items()
        ),
    )


def train(labelled: DataFrame, cutoff: date) -> LinearModel:
    """Fit a classifier to the `is_bad` labels of the days before `cutoff`."""
    examples = labelled.filter((F.col("day") < cutoff) & F.isnotnull("is_bad"))
    return fit_classifier(
        examples.withColumn("label", F.col("is_bad").cast("double")), _FALLBACK_MODEL
    )


def score(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add a `score` from 0 to 1, where higher means the target candle is more likely to be bad."""
    return features.withColumn("score", 1 / (1 + F.exp(-model.prediction())))


def _range_plus_gaps(venue: Venue) -> Column:
    """Sum a candle's log range and its gaps to adjacent candles. A spike in any price increases one of these."""
    pair_window = Window.partitionBy("key_name").orderBy("day")
    open_, high, low, close = (f"{field}_{venue.name}" for field in PRICE_COLUMNS)
    gap_before = F.abs(log_ratio(open_, F.lag(close).over(pair_window)))
    gap_after = F.abs(log_ratio(F.lead(open_).over(pair_window), close))
    return (
        F.abs(log_ratio(high, low)) + F.zeroifnull(gap_before) + F.zeroifnull(gap_after)
    )
