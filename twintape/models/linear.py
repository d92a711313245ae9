"""Linear models fitted with MLlib and applied as native column expressions."""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.storage.editions import VersionedOutput
from twintape.storage.files import FileSystem

_log = logging.getLogger(__name__)

# Distributed floating-point sums vary in their last digits between runs. Rounding keeps models reproducible.
SIGNIFICANT_DIGITS = 6
_MODEL_FILE = "model.json"


def settled(number: float) -> float:
    """Round a fitted value to `SIGNIFICANT_DIGITS` to remove noise caused by summation order."""
    return float(f"{number:.{SIGNIFICANT_DIGITS}g}")


@dataclass(frozen=True)
class LinearModel:
    """One weight per feature column, plus an intercept. `trained` is False for manually set weights."""

    weights: dict[str, float]
    intercept: float = 0.0
    trained: bool = False

    @classmethod
    def of(
        cls, features: Sequence[str], weights: Iterable[float], intercept: float
    ) -> "LinearModel":
        return cls(
            dict(zip(features, map(settled, weights), strict=True)),
            settled(intercept),
            trained=True,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the latest model saved at `path`."""
        text = FileSystem(spark, path).read_text(
            f"{VersionedOutput(spark, path).current()}/{_MODEL_FILE}"
        )
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        with VersionedOutput(spark, path).publish() as version:
            FileSystem(spark, path).write_text(
                f"{version.path}/{_MODEL_FILE}", json.dumps(asdict(self), indent=2)
            )

    def prediction(self) -> Column:
        return sum(
            (weight * F.col(feature) for feature, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_regression(examples: DataFrame, fallback: LinearModel) -> LinearModel:
    """Fit a least-squares regression of `label` on the feature columns of `fallback`, weighted by `weight`.

    If there are fewer than two distinct labels, log a warning and return `fallback`.
    """
    return _fit(
        LinearRegression(solver="normal", regParam=1e-6, weightCol="weight"),
        examples,
        fallback,
    )


def fit_classifier(examples: DataFrame, fallback: LinearModel) -> LinearModel:
    """Fit a logistic regression predicting the log odds of a 0/1 `label`. See `fit_regression` for `fallback`."""
    return _fit(LogisticRegression(regParam=0.01, tol=1e-4), examples, fallback)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    fallback: LinearModel,
) -> LinearModel:
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        _log.warning(
            "the examples have fewer than two different labels; using untrained weights %s",
            fallback.weights,
        )
        return fallback
    features = list(fallback.weights)
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    return LinearModel.of(features, model.coefficients.toArray(), model.intercept)
