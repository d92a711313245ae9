"""Forecasts based on each pair's recent history, with weights fitted across all pairs.

No feature identifies a pair, so both models also apply to unseen pairs.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.numbers import log_ratio
from twintape.models.linear import LinearModel, fit_regression
from twintape.storage.scratch import materialize

# A larger log ratio between the venues' closes is treated as a bad price rather than a premium.
_MAX_PREMIUM = 0.03
# Mean absolute daily change at which a premium is treated as half noise and weighted by 0.5.
_NOISY_PREMIUM = 0.005
# Wider daily ranges are mostly price spikes, so they are clipped to this value for forecasting.
_MAX_RANGE = 0.5

_FALLBACK_PREMIUM_MODEL = LinearModel({"last": 0.5, "week": 0.25, "ever": 0.25})
_FALLBACK_RANGE_MODEL = LinearModel(
    {"today": 0.0, "week": 0.5, "month": 0.25, "ever": 0.25}
)


def estimate_target_closes(aligned: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the target close from `cutoff` onwards by applying the pair's expected premium to the anchor close.

    The premium is forecast from prior days only. Noisy premiums are shrunk towards zero and
    down-weighted in training.
    """
    pair_window = Window.partitionBy("key_name").orderBy("day")
    prior_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    premium = log_ratio("close_target", "close_anchor")
    lag_features = {
        "last": F.last("label", ignorenulls=True).over(prior_window),
        "week": F.avg("label").over(pair_window.rowsBetween(-7, -1)),
        "ever": F.avg("label").over(prior_window),
    }
    noise = F.coalesce(
        F.avg(F.abs(F.col("label") - F.col("last"))).over(prior_window),
        F.lit(_NOISY_PREMIUM),
    )
    features = materialize(
        aligned.filter("close_anchor > 0")
        .select("key_name", "day", "close_anchor", "close_target")
        .withColumn("label", F.when(F.abs(premium) <= _MAX_PREMIUM, premium))
        .withColumns(lag_features)
        .withColumn("weight", 1 / (1 + F.pow(noise / _NOISY_PREMIUM, 2)))
        .withColumns(
            {name: F.zeroifnull(name) * F.col("weight") for name in lag_features}
        )
    )
    model = fit_regression(
        features.filter((F.col("day") < cutoff) & F.isnotnull("label")),
        _FALLBACK_PREMIUM_MODEL,
    )
    estimate = (F.col("close_anchor") * F.exp(model.prediction())).alias("estimate")
    return features.filter(F.col("day") >= cutoff).select(
        "key_name", "day", "close_anchor", "close_target", estimate
    )


def forecast_ranges(candles: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the next day's high/low log ratio from `cutoff` onwards.

    Ranges are skewed, so the model is fitted on their square roots. This puts forecasts near the median,
    which minimises absolute error.
    """
    pair_window = Window.partitionBy("key_name").orderBy("day")
    has_next_day = F.datediff(F.lead("day").over(pair_window), "day") == 1
    features = materialize(
        candles.filter("low > 0 AND high >= low")
        .select("key_name", "day", log_ratio("high", "low").alias("day_range"))
        .withColumn("today", F.sqrt(F.least("day_range", F.lit(_MAX_RANGE))))
        .withColumns(
            {
                "week": F.avg("today").over(pair_window.rowsBetween(-6, 0)),
                "month": F.avg("today").over(pair_window.rowsBetween(-29, 0)),
                "ever": F.avg("today").over(pair_window),
                "next_range": F.when(
                    has_next_day, F.lead("day_range").over(pair_window)
                ),
                "label": F.when(has_next_day, F.lead("today").over(pair_window)),
                "weight": F.lit(1.0),
            }
        )
    )
    # Labels come from the next day, which must also precede the cutoff to avoid data leakage.
    model = fit_regression(
        features.filter((F.date_add("day", 1) < cutoff) & F.isnotnull("label")),
        _FALLBACK_RANGE_MODEL,
    )
    forecast = F.pow(F.greatest(model.prediction(), F.lit(0.0)), 2).alias("forecast")
    return features.filter(F.col("day") >= cutoff).select(
        "key_name", "day", "day_range", "next_range", forecast
    )
