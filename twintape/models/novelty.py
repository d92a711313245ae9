"""Detect anomalous candles without a second venue for comparison.

Shape features are normalised by each pair's median range, so one model fits both low- and
high-volatility pairs. Normal candles are modelled as a Gaussian, and a candle's anomaly score is its
Mahalanobis distance from that distribution.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.candles import is_complete
from twintape.functions.numbers import log_ratio, positive_or_null
from twintape.models.linear import LinearModel
from twintape.settings import PRICE_COLUMNS

SHAPE_FEATURES = ("opening_gap", "closing_gap", "upper_wick", "lower_wick", "body")

# Added to every variance to avoid division by zero when a feature is constant in training.
_MIN_VARIANCE = 1e-3
# Lower bound on the median range, for pairs with almost no price movement.
_MIN_RANGE = 1e-3


@dataclass(frozen=True)
class WhiteningModel:
    """Linear transforms that decorrelate the shape features of normal candles, giving mean 0 and variance 1."""

    whitened: dict[str, LinearModel]

    def distance(self) -> Column:
        return F.sqrt(
            sum(F.pow(axis.prediction(), 2) for axis in self.whitened.values())
        )

    def oddest_shape(self) -> Column:
        magnitudes = (
            F.struct(
                F.abs(axis.prediction()).alias("size"), F.lit(feature).alias("shape")
            )
            for feature, axis in self.whitened.items()
        )
        return F.greatest(*magnitudes)["shape"]


def build_shape_features(candles: DataFrame) -> DataFrame:
    """Build shape features per daily candle, flagging valid prices (`usable`) and single-venue pairs (`one_venue`)."""
    series_window = Window.partitionBy("key_name", "venue")
    ordered_window = series_window.orderBy("day")
    pair_window = Window.partitionBy("key_name")

    def lag_by_days(field: str, offset: int) -> Column:
        is_adjacent = (
            F.datediff("day", F.lag("day", offset).over(ordered_window)) == offset
        )
        return F.when(is_adjacent, F.lag(field, offset).over(ordered_window))

    ratios = (
        log_ratio("open", "previous_close"),
        log_ratio("close", "next_open"),
        log_ratio("high", F.greatest("open", "close")),
        log_ratio(F.least("open", "close"), "low"),
        log_ratio("close", "open"),
    )
    scale = F.greatest(
        F.median(positive_or_null(log_ratio("high", "low"))).over(series_window),
        F.lit(_MIN_RANGE),
    )
    features = (
        F.asinh(F.zeroifnull(ratio) / F.col("unit")).alias(name)
        for name, ratio in zip(SHAPE_FEATURES, ratios)
    )
    is_usable = (is_complete() & (F.least(*PRICE_COLUMNS) > 0)).alias("usable")
    return (
        candles.withColumn(
            "one_venue",
            F.min("venue").over(pair_window) == F.max("venue").over(pair_window),
        )
        .withColumns(
            {
                "previous_close": lag_by_days("close", 1),
                "next_open": lag_by_days("open", -1),
                "unit": scale,
            }
        )
        .select("venue", "key_name", "day", "one_venue", is_usable, *features)
    )


def fit_whitening_model(features: DataFrame, threshold: float) -> WhiteningModel:
    """Fit on usable candles, then refit without outliers beyond `threshold`, which inflate the initial covariance."""
    usable = features.filter("usable")
    return _fit(usable.filter(_fit(usable).distance() <= threshold))


def score(features: DataFrame, model: WhiteningModel, threshold: float) -> DataFrame:
    """Return each candle's `score`, `is_anomaly` flag and, for anomalies, the most extreme feature as `cause`.

    Candles with a missing or non-positive price get a null score and the cause 'unusable_price'.
    """
    is_usable = F.col("usable")
    cause = F.when(~is_usable, "unusable_price").when(
        F.col("score") > threshold, model.oddest_shape()
    )
    scored = features.withColumn(
        "score", F.when(is_usable, model.distance())
    ).withColumn("cause", cause)
    return scored.select(
        "venue",
        "key_name",
        "day",
        "score",
        F.isnotnull("cause").alias("is_anomaly"),
        "cause",
    )


def _fit(features: DataFrame) -> WhiteningModel:
    means_sql = ", ".join(f"avg({feature})" for feature in SHAPE_FEATURES)
    products_sql = ", ".join(
        f"avg({left} * {right})" for left in SHAPE_FEATURES for right in SHAPE_FEATURES
    )
    moments = features.selectExpr(
        f"array({means_sql})", f"array({products_sql})"
    ).first()
    mean, second_moments = (
        np.nan_to_num(np.array(values, float)) for values in moments
    )
    covariance = second_moments.reshape(len(SHAPE_FEATURES), -1) - np.outer(mean, mean)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance + _MIN_VARIANCE * np.eye(len(SHAPE_FEATURES))
    )
    # ZCA whitening (the symmetric inverse square root) keeps each whitened axis closest to its original feature.
    whitening = eigenvectors / np.sqrt(eigenvalues) @ eigenvectors.T
    return WhiteningModel(
        {
            name: LinearModel.of(SHAPE_FEATURES, row, -row @ mean)
            for name, row in zip(SHAPE_FEATURES, whitening)
        }
    )
