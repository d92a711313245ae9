"""Correlated pair search: exact results across tiles and high recall with LSH."""

import numpy as np
import pandas as pd
import pytest

from twintape import plans
from twintape.operators.correlation import (
    LSHConfig,
    SearchConfig,
    find_correlated_groups,
    find_nearest_neighbours,
)
from twintape.operators.series_hashing import SeriesHasher

from tests.support import (
    assert_same_rows,
    day,
    run_reference_sql,
    make_df,
    collect_sorted_rows,
)

CLOSES_SCHEMA = "key_name string, day date, close double"


def make_close_rows(key_name, returns, first_day=1):
    prices = np.exp(np.cumsum([0, *returns]))
    return [(key_name, day(first_day + n), price) for n, price in enumerate(prices)]


def top_five_per_pair(correlations):
    ranked = correlations.sort_values(
        ["correlation", "other_key_name"], ascending=[False, True]
    )
    return ranked.groupby("key_name").head(5)


def test_results_do_not_depend_on_block_size(spark, small):
    search_config = SearchConfig(block_size=5, tile_size=2)
    assert_same_rows(
        plans.comoving_pair_groups(spark, small, search=search_config),
        run_reference_sql("comoving_pair_groups", small),
    )
    reference = run_reference_sql("return_correlations", small)
    expected = reference.take(top_five_per_pair(reference.to_pandas()).index.to_numpy())
    assert_same_rows(
        plans.approx_correlated_pairs(spark, small, search=search_config), expected
    )


def test_lsh_has_high_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    reference = top_five_per_pair(
        run_reference_sql("return_correlations", data_dir).to_pandas()
    )
    actual = plans.approx_correlated_pairs(spark, data_dir).toPandas()
    strong_pairs = reference.query("correlation >= 0.8")
    assert len(
        strong_pairs.merge(actual, on=["key_name", "other_key_name", "common_days"])
    ) >= 0.95 * len(strong_pairs)
    assert actual.key_name.nunique() >= 0.95 * reference.key_name.nunique()


def test_constant_short_and_anticorrelated_series_are_not_grouped():
    returns = np.random.default_rng(1).normal(0, 0.02, 400)
    rows = [
        *make_close_rows("base", returns[:200]),
        *make_close_rows("just enough", returns[20:200], 21),
        *make_close_rows("one day short", returns[21:200], 22),
        *make_close_rows("opposite", -returns[:200]),
        *make_close_rows("still while shared", [0] * 200 + list(returns[200:])),
        *make_close_rows("single day", []),
    ]
    groups_df = find_correlated_groups(
        make_df(rows, CLOSES_SCHEMA), 0.8, SearchConfig()
    )
    assert groups_df.count() == 6
    assert collect_sorted_rows(groups_df.where("group_size > 1")) == [
        ("base", "base", 2),
        ("just enough", "base", 2),
    ]
    neighbours_df = find_nearest_neighbours(
        make_df(rows, CLOSES_SCHEMA), 5, SearchConfig()
    ).where("key_name = 'base'")
    assert collect_sorted_rows(neighbours_df.drop("key_name")) == [
        ("just enough", 180, pytest.approx(1)),
        ("opposite", 200, pytest.approx(-1)),
    ]


def test_oversized_bucket_is_fully_searched_and_ties_break_by_lowest_name():
    returns = np.random.default_rng(2).normal(0, 0.02, 200)
    names = [f"copy {n:02}" for n in range(30)]
    identical_series_df = make_df(
        [row for name in names for row in make_close_rows(name, returns)], CLOSES_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        identical_series_df, 2, SearchConfig(block_size=8, tile_size=3)
    )
    expected = [
        (name, other) for name in names for other in [n for n in names if n != name][:2]
    ]
    assert collect_sorted_rows(neighbours_df, "key_name", "other_key_name") == expected


def test_lsh_has_high_recall_with_staggered_start_dates():
    rng = np.random.default_rng(3)
    market_returns = rng.normal(0, 0.01, 400)
    sector_returns = rng.normal(0, 0.02, (100, 400))
    rows, returns_by_pair = [], {}
    for n in range(400):
        start = int(rng.integers(0, 210))
        returns = (
            market_returns + sector_returns[n // 4] + rng.normal(0, 0.0105, 400)
        )[start:]
        rows += make_close_rows(f"P{n:03}", returns, start)
        returns_by_pair[f"P{n:03}"] = pd.Series(returns, range(start, 400))
    corr_matrix = (
        pd.DataFrame(returns_by_pair)
        .corr(min_periods=180)
        .rename_axis(index="key_name", columns="other_key_name")
    )
    reference = (
        corr_matrix.stack()
        .rename("correlation")
        .reset_index()
        .query("key_name != other_key_name")
    )

    actual = find_nearest_neighbours(
        make_df(rows, CLOSES_SCHEMA), 5, SearchConfig()
    ).toPandas()
    join_keys = ["key_name", "other_key_name"]
    strong_pairs = top_five_per_pair(reference).query("correlation >= 0.8")
    assert len(strong_pairs) > 500
    assert len(strong_pairs.merge(actual, on=join_keys)) >= 0.95 * len(strong_pairs)
    assert actual.key_name.nunique() == 400
    joined = actual.merge(reference, on=join_keys, how="left")
    np.testing.assert_allclose(joined.correlation_x, joined.correlation_y, atol=1e-9)


@pytest.mark.parametrize(
    ("missing", "span"), [(0, 180), (0, 730), (0.1, 300), (0.25, 600), (0.25, 730)]
)
def test_correlated_series_with_missing_closes_share_a_bucket_at_scale(missing, span):
    rng = np.random.default_rng(4)
    lsh_config = LSHConfig()
    hasher = SeriesHasher(
        300_000, 180, lsh_config.strong, lsh_config.recall, lsh_config.seed
    )

    def hash_noisy_series(series_id, base_returns):
        has_close = rng.random(span + 1) >= missing
        days = np.flatnonzero(has_close[1:] & has_close[:-1])
        returns = (base_returns + rng.normal(0, 0.01, span))[days]
        return set(hasher.buckets(series_id, days + series_id // 2, returns).tolist())

    shared_returns = rng.normal(0, 0.02, (300, span))
    collisions = [
        bool(hash_noisy_series(2 * n, base) & hash_noisy_series(2 * n + 1, base))
        for n, base in enumerate(shared_returns)
    ]
    assert np.mean(collisions) >= 0.92


def test_groups_match_brute_force_for_staggered_series_with_gaps():
    rng = np.random.default_rng(5)
    sector_returns = rng.normal(0, 0.02, (12, 1200))
    prices = {}
    for n in range(120):
        start = int(rng.integers(0, 900))
        days = np.arange(start, min(start + int(rng.integers(200, 500)), 1200))
        series = pd.Series(
            np.exp(
                np.cumsum(sector_returns[n % 12, days] + rng.normal(0, 0.01, len(days)))
            ),
            days,
        )
        prices[f"P{n:03}"] = series[rng.random(len(days)) > 0.05]
    returns = np.log(pd.DataFrame(prices).reindex(range(1200))).diff()
    reachability = (returns.corr(min_periods=180) >= 0.8).to_numpy() | np.eye(
        120, dtype=bool
    )
    for _ in range(7):
        reachability = reachability @ reachability
    expected = [
        (name, f"P{row.argmax():03}", row.sum())
        for name, row in zip(prices, reachability, strict=True)
    ]
    assert 12 < len({group for _, group, _ in expected}) < 100

    rows = [
        (name, day(int(day_number)), price)
        for name, series in prices.items()
        for day_number, price in series.items()
    ]
    assert (
        collect_sorted_rows(
            find_correlated_groups(
                make_df(rows, CLOSES_SCHEMA),
                0.8,
                SearchConfig(block_size=16, tile_size=5),
            )
        )
        == expected
    )
