"""Trained models outperform their baselines on held-out days."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from twintape import plans
from twintape.models import bad_bars, clusters, factor, forecasts, novelty
from twintape.models.linear import LinearModel
from twintape.plans.learning import DEFAULT_CUTOFF
from twintape.sources.reviews import read_verdicts
from twintape.storage.scratch import materialize

from tests.support import (
    ALIGNED_SCHEMA,
    day,
    run_reference_sql,
    make_df,
    collect_sorted_rows,
    make_constant_history,
)

LATER_DATE = date(2023, 9, 1)


@pytest.fixture(scope="module")
def aligned(spark, small):
    return materialize(plans.align_venues(spark, small))


def area_under_roc(scores, labels):
    positive_scores = scores[labels].to_numpy()[:, None]
    negative_scores = scores[~labels].to_numpy()
    return (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean()


def test_classifier_ranks_bad_bars_first(spark, small, aligned, out):
    scored = plans.bad_bar_classifier(spark, small, out).toPandas()
    assert len(scored) == aligned.where(F.col("day") >= DEFAULT_CUTOFF).count()
    assert scored.score.between(0, 1).all()
    labelled = scored.dropna()
    assert area_under_roc(labelled.score, labelled.is_bad.astype(bool)) >= 0.9
    saved_model = LinearModel.load(spark, f"{out}/bad_bar_model")
    assert saved_model.trained and saved_model.weights["blame"] > 0


def test_classifier_is_independent_of_holdout_labels_and_partitioning(
    spark, small, aligned
):
    labelled_df = materialize(
        bad_bars.build_features(aligned).join(
            read_verdicts(spark, small), ["key_name", "day"]
        )
    )
    flipped_holdout_df = labelled_df.withColumn(
        "is_bad", F.col("is_bad") != (F.col("day") >= DEFAULT_CUTOFF)
    )
    assert bad_bars.train(
        flipped_holdout_df.repartition(5), DEFAULT_CUTOFF
    ) == bad_bars.train(labelled_df, DEFAULT_CUTOFF)


def test_classifier_without_labels_warns_and_still_ranks_spike_first(caplog):
    features_df = bad_bars.build_features(
        make_df(
            make_constant_history("AB", 20, high_target={7: 150}, low_anchor={9: None}),
            ALIGNED_SCHEMA,
        )
    )
    model = bad_bars.train(
        features_df.withColumn("is_bad", F.lit(None).cast("boolean")), day(30)
    )
    assert not model.trained and "untrained" in caplog.text
    assert bad_bars.score(features_df, model).orderBy(
        F.desc_nulls_first("score")
    ).first().day == day(7)


def test_close_estimates_beat_anchor_close_baseline(spark, small):
    predictions = plans.target_close_estimate(spark, small).toPandas()
    assert (np.isfinite(predictions.estimate) & (predictions.estimate > 0)).all()
    labelled = predictions.query("close_target > 0")
    errors = (
        (labelled[["estimate", "close_anchor"]].div(labelled.close_target, axis=0) - 1)
        .abs()
        .clip(upper=0.02)
        .mean()
    )
    assert errors["estimate"] < 0.9 * errors["close_anchor"]


def test_close_estimate_does_not_leak_same_day_target_close(aligned):
    perturbed_close = F.col("close_target") * F.when(
        F.col("day") >= LATER_DATE, 1.01
    ).otherwise(1)
    results = [
        collect_sorted_rows(
            forecasts.estimate_target_closes(df, DEFAULT_CUTOFF).where(
                F.col("day") <= LATER_DATE
            ),
            "day",
            "estimate",
        )
        for df in (
            aligned,
            aligned.withColumn("close_target", perturbed_close).repartition(5),
        )
    ]
    assert results[0] == results[1]


def test_range_forecasts_beat_persistence_baseline(spark, small):
    predictions = plans.next_day_range_forecast(spark, small).toPandas()
    assert (np.isfinite(predictions.forecast) & (predictions.forecast >= 0)).all()

    candles = (
        run_reference_sql("session_daily_candles", small)
        .to_pandas()
        .sort_values(["key_name", "day"])
    )
    log_ranges = np.log(candles.query("high >= low > 0").eval("high / low"))
    candles = candles.assign(
        day_range=log_ranges,
        next_range=lambda pdf: pdf.groupby("key_name").day_range.shift(-1),
    )
    expected = candles[candles.day >= DEFAULT_CUTOFF].dropna(subset="day_range")
    range_columns = ["day_range", "next_range"]
    np.testing.assert_allclose(
        predictions.sort_values(["key_name", "day"])[range_columns],
        expected[range_columns],
    )

    labelled = predictions.dropna()
    assert (labelled.forecast - labelled.next_range).abs().mean() < 0.85 * (
        labelled.day_range - labelled.next_range
    ).abs().mean()


def test_range_forecast_has_no_lookahead(aligned):
    candles_df = aligned.selectExpr(
        "key_name", "day", "high_anchor AS high", "low_anchor AS low"
    )
    results = [
        collect_sorted_rows(
            forecasts.forecast_ranges(df, DEFAULT_CUTOFF)
            .where(F.col("day") <= LATER_DATE)
            .drop("next_range")
        )
        for df in (
            candles_df,
            candles_df.where(F.col("day") <= LATER_DATE).repartition(5),
        )
    ]
    assert results[0] == results[1]


def test_clusters_are_compact_and_deterministic(spark, small, aligned):
    clusters_df = plans.pair_quality_clusters(spark, small)
    rerun_df = clusters.assign_clusters(
        clusters.build_pair_profiles(aligned).repartition(5), 4, seed=42
    )
    assert collect_sorted_rows(
        clusters_df, "key_name", "cluster_id"
    ) == collect_sorted_rows(rerun_df, "key_name", "cluster_id")

    pairs = clusters_df.toPandas()
    features = pairs.filter(like="_share")
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(pairs.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index[squared_distances.argmin(axis=1)]) == list(
        pairs.cluster_id
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_pair_profiles():
    flat_candle_overrides = {
        f"{field}_target": {2: 105} for field in ("open", "high", "low")
    }
    rows = make_constant_history(
        "AB",
        4,
        close_target={1: 110, 3: None},
        volume_target={1: 9},
        **flat_candle_overrides,
    )
    rows += make_constant_history("CD", 1, volume_target={1: None})
    assert collect_sorted_rows(
        clusters.build_pair_profiles(make_df(rows, ALIGNED_SCHEMA))
    ) == [("AB", 0.25, 0.25, 0.75), ("CD", 0.0, 0.0, 0.0)]


def test_market_factor_maximises_explained_variance_on_sample_data(spark, small):
    anchor_returns = (
        run_reference_sql("returns_and_volatility", small)
        .to_pandas()
        .query("venue == 'anchor'")
    )
    returns = anchor_returns.pivot(index="day", columns="key_name", values="log_return")
    scaled_returns = ((returns - returns.mean()) / returns.std()).fillna(0)
    actual = (
        plans.market_factor(spark, small).toPandas().set_index("key_name").sort_index()
    )
    assert actual.days.to_dict() == returns.count().to_dict()
    assert (actual.loading**2).sum() == pytest.approx(1) and actual.loading.sum() > 0
    assert ((scaled_returns @ actual.loading) ** 2).sum() >= 0.99999 * np.linalg.norm(
        scaled_returns, 2
    ) ** 2


def test_sample_candles_labelled_bad_have_higher_anomaly_scores(spark, small):
    scored_df = plans.unsupervised_candle_anomalies(spark, small)
    labelled = (
        scored_df.where("venue = 'target'")
        .join(read_verdicts(spark, small), ["key_name", "day"])
        .toPandas()
    )
    assert area_under_roc(labelled.score, labelled.is_bad.astype(bool)) >= 0.85


def test_market_factor_matches_first_singular_vector():
    rng = np.random.default_rng(6)
    market_returns = rng.normal(0, 0.01, 120)
    scaled_returns = np.zeros((120, 60))
    rows = [("constant", day(n), 5.0) for n in range(9)]
    for pair in range(60):
        start = int(rng.integers(0, 60))
        returns = (rng.normal(0.5, 0.6) * market_returns + rng.normal(0, 0.01, 120))[
            start:
        ]
        scaled_returns[start:, pair] = (returns - returns.mean()) / returns.std(ddof=1)
        rows += [
            (f"P{pair:02}", day(start + n), price)
            for n, price in enumerate(np.exp(np.cumsum([0, *returns])))
        ]
    expected = np.linalg.svd(scaled_returns)[2][0]

    actual = collect_sorted_rows(
        factor.factor_loadings(make_df(rows, "key_name string, day date, close double"))
    )
    assert [days for _, days, _ in actual] == list(
        np.count_nonzero(scaled_returns, axis=0)
    )
    np.testing.assert_allclose(
        [loading for *_, loading in actual],
        expected * np.sign(expected.sum()),
        atol=1e-5,
    )
    assert sum(loading**2 for *_, loading in actual) == pytest.approx(1, abs=1e-9)


def test_injected_spikes_are_detected_without_a_second_venue():
    rng = np.random.default_rng(7)
    rows = []
    for key_name, volatility in {"calm": 0.004, "wild": 0.04}.items():
        log_prices = np.cumsum(rng.normal(0, volatility, 1001))
        wicks = np.abs(rng.normal(0, volatility / 2, (2, 1000)))
        body = np.stack([log_prices[:-1], log_prices[1:]])
        log_ohlc = np.stack(
            [
                body[0],
                body.max(axis=0) + wicks[0],
                body.min(axis=0) - wicks[1],
                body[1],
            ],
            axis=1,
        )
        log_ohlc[100, 1] += 12 * volatility
        log_ohlc[200, 2] -= 12 * volatility
        log_ohlc[300, 0] = -np.inf
        rows += [
            ("target", key_name, day(n), *prices)
            for n, prices in enumerate(np.exp(log_ohlc))
        ]
    schema = "venue string, key_name string, day date, open double, high double, low double, close double"
    features_df = materialize(novelty.build_shape_features(make_df(rows, schema)))
    anomalies_df = novelty.score(
        features_df, novelty.fit_whitening_model(features_df, 6.0), 6.0
    ).where("is_anomaly")
    injected_anomalies = {100: "upper_wick", 200: "lower_wick", 300: "unusable_price"}
    expected = [
        (key_name, day(n), cause)
        for key_name in ("calm", "wild")
        for n, cause in injected_anomalies.items()
    ]
    assert collect_sorted_rows(anomalies_df, "key_name", "day", "cause") == expected
