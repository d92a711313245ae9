"""The market factor: the first principal component of all pairs' standardised daily returns.

The number of pairs is unbounded, but the number of days is not. The component is therefore computed along
the day dimension with a distributed matrix product, then joined back to obtain each pair's loading.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twintape.operators.market import daily_return
from twintape.storage.scratch import materialize, staged

_SUBSPACE_WIDTH = 32
_PAIRS_PER_PRODUCT = 512
_CONVERGENCE_TOLERANCE = 1e-7


def factor_loadings(candles: DataFrame) -> DataFrame:
    """Compute each pair's number of returns (`days`) and factor `loading`. The loading vector has unit norm.

    Missing returns are treated as 0 after standardisation, and pairs with zero return variance are excluded.
    """
    z_scores = materialize(_standardised_returns(candles))
    daily_totals = (
        z_scores.groupBy("day_no")
        .agg(F.sum("entry").alias("total"))
        .toArrow()
        .sort_by("day_no")
    )
    calendar = daily_totals["day_no"].to_numpy()
    weights = _fit_day_weights(z_scores, calendar) if len(calendar) else np.zeros(0)
    if weights @ daily_totals["total"].to_numpy() < 0:
        weights = -weights
    day_weights = candles.sparkSession.createDataFrame(
        pa.table({"day_no": calendar, "weight": weights})
    )
    return (
        z_scores.join(F.broadcast(day_weights), "day_no")
        .groupBy("key_name")
        .agg(
            F.count("*").alias("days"),
            F.sum(F.col("entry") * F.col("weight")).alias("loading"),
        )
    )


def _standardised_returns(candles: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy("key_name")
    ret = F.col("move")
    z_score = F.try_divide(
        ret - F.avg(ret).over(pair_window), F.stddev_samp(ret).over(pair_window)
    )
    returns = candles.withColumn("move", daily_return("close"))
    return returns.select(
        "key_name", F.unix_date("day").alias("day_no"), z_score.alias("entry")
    ).dropna()


def _fit_day_weights(z_scores: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Use subspace iteration to fit the day weights that map a pair's standardised returns to its loading.

    Each iteration collects only a few values per day. The explained variance increases monotonically towards its
    maximum, so iteration stops once the relative gain is within tolerance.
    """
    grouped = z_scores.groupBy("key_name").agg(
        F.collect_list(F.struct("day_no", "entry")).alias("points")
    )
    subspace = np.random.default_rng(0).standard_normal(
        (len(calendar), _SUBSPACE_WIDTH)
    )
    variance, gain = 0.0, np.inf
    with staged(grouped.select("points.day_no", "points.entry")) as series:
        while gain > _CONVERGENCE_TOLERANCE * variance:
            basis, _ = np.linalg.qr(subspace)
            subspace = _multiply_gram_matrix(series, calendar, basis)
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
            variance, gain = eigenvalues[-1], eigenvalues[-1] - variance
    return basis @ eigenvectors[:, -1] / np.sqrt(variance)


def _multiply_gram_matrix(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute X'X times `basis`, where X has one row per pair and one column per day in `calendar`."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_PRODUCT):
                days, z_scores = batch.slice(start, _PAIRS_PER_PRODUCT).columns
                row_indices = np.repeat(
                    np.arange(len(days)), pc.list_value_length(days)
                )
                matrix = np.zeros((len(days), len(calendar)))
                matrix[row_indices, np.searchsorted(calendar, days.flatten())] = (
                    z_scores.flatten()
                )
                total += matrix.T @ (matrix @ basis)
        yield pa.record_batch({"row": np.arange(len(total)), "cells": list(total)})

    sum_expr = vector_to_array(Summarizer.sum(array_to_vector(F.col("cells")))).alias(
        "cells"
    )
    product = (
        series.mapInArrow(compute_partial_product, "row bigint, cells array<double>")
        .groupBy("row")
        .agg(sum_expr)
    )
    return (
        pc.list_flatten(product.toArrow().sort_by("row")["cells"])
        .to_numpy()
        .reshape(basis.shape)
    )
