"""ML jobs on the archived candles. Supervised models train on data before a cutoff and predict from it onwards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.models import bad_bars, clusters, factor, forecasts, novelty
from twintape.models.linear import LinearModel
from twintape.operators.resample import to_date_keyed
from twintape.operators.reshape import union_venues
from twintape.plans.anomalies import repair_anomalies
from twintape.plans.candles import align_venues
from twintape.plans.inputs import read_anchor_daily_candles, read_daily_candles
from twintape.settings import DEFAULT_RULES, DEFAULT_SEED, Rules
from twintape.sources.reviews import read_verdicts
from twintape.storage.scratch import materialize, resolve_output_folder

DEFAULT_CUTOFF = date(2023, 7, 1)


def bad_bar_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a classifier on analyst labels and score target candles from 0 (valid) to 1 (bad).

    Unlike the z-score threshold, the model also accounts for small errors and which venue moved. It is saved as
    `bad_bar_model` and reloaded for scoring. Returns one row per pair and day from the cutoff onwards, with the
    `is_bad` label where available.
    """
    features_df = bad_bars.build_features(align_venues(spark, data_dir, rules=rules))
    labelled_df = materialize(
        features_df.join(read_verdicts(spark, data_dir), ["key_name", "day"], "left")
    )
    model_path = f"{resolve_output_folder(spark, output_dir)}/bad_bar_model"
    bad_bars.train(labelled_df, cutoff).save(spark, model_path)
    scored_df = bad_bars.score(
        labelled_df.filter(F.col("day") >= cutoff), LinearModel.load(spark, model_path)
    )
    return scored_df.select("key_name", "day", "score", "is_bad")


def target_close_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the target close from the anchor close, giving a better imputed value than the raw anchor close.

    Returns one row per pair and day from the cutoff onwards. The `estimate` tracks the target's recent price
    premium and never uses the same day's target candle.
    """
    return forecasts.estimate_target_closes(
        align_venues(spark, data_dir, rules=rules), cutoff
    )


def next_day_range_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each pair's next-day price range as a baseline for detecting unusual moves.

    Returns one row per pair and day from the cutoff onwards, with that day's log high/low ratio, the next day's
    actual ratio if known, and the next day's `forecast`.
    """
    return forecasts.forecast_ranges(
        read_anchor_daily_candles(spark, data_dir, rules), cutoff
    )


def pair_quality_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 4,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster pairs by data quality profile so that each cluster can be handled separately.

    Returns one row per pair, with its `cluster_id` and the three clustering features: how often the closes differ
    by more than 1%, how often the target is flat, and the target's share of the volume.
    """
    return clusters.assign_clusters(
        clusters.build_pair_profiles(align_venues(spark, data_dir, rules=rules)),
        count,
        seed,
    )


def market_factor(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the market factor as the first principal component of the anchor's returns.

    Returns one row per repaired pair with non-zero return variance, with its observation count and `loading`.
    """
    repaired_df = repair_anomalies(spark, data_dir, rules=rules)
    return factor.factor_loadings(
        repaired_df.selectExpr("key_name", "day", "close_anchor AS close")
    )


def unsupervised_candle_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance: float = 6.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect anomalous candles in single-venue pairs, which cannot be validated against the other venue.

    The model is fitted on the shape features of all candles. Returns one row per venue, pair and day, with the
    distance from a typical candle as `score`, an `is_anomaly` flag, and the `cause` of each anomaly.
    """
    sessions_df, target_df = read_daily_candles(spark, data_dir, rules)
    features_df = materialize(
        novelty.build_shape_features(
            to_date_keyed(union_venues(sessions_df.drop("bars"), target_df))
        )
    )
    return novelty.score(
        features_df.filter("one_venue"),
        novelty.fit_whitening_model(features_df, max_distance),
        max_distance,
    )
