"""Tests that sketch estimates stay within their error bounds."""

import math

import pandas as pd
import pytest

from twintape import plans
from twintape.operators.sketches import find_frequent_pairs

from tests.support import run_reference_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def large(data_root):
    """Return the path of a dataset large enough to put the sketches into estimation mode."""
    return str(data_root / "sf0.1")


def assert_near_rank(estimate, values, quantile, rank_error):
    sorted_values = values.sort_values().to_numpy()
    n = len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n + 1), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def append_total_rows(pdf, label_column):
    return pd.concat([pdf, pdf.assign(**{label_column: "all"})])


def test_deviation_quantiles(spark, large):
    deviations_pdf = (
        run_reference_sql("paired_prices", large).to_pandas().dropna(subset="dev")
    )
    deviations_pdf["month"] = deviations_pdf.day.astype(str).str[:7]
    groups = append_total_rows(deviations_pdf, "month").groupby(["field", "month"]).dev
    estimates = plans.approx_deviation_quantiles(spark, large).collect()
    assert {
        (row.field, row.month): row.n for row in estimates
    } == groups.size().to_dict()
    for row in estimates:
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_near_rank(
                estimate, groups.get_group((row.field, row.month)), quantile, 0.001
            )


def test_trade_size_quantiles(spark, large):
    groups = (
        run_reference_sql("trade_tape", large)
        .to_pandas()
        .query("qty > 0")
        .groupby(["venue", "key_name"])
        .qty
    )
    estimates = plans.approx_trade_size_quantiles(spark, large).collect()
    assert {
        (row.venue, row.key_name): row.trades for row in estimates
    } == groups.size().to_dict()
    for row in estimates:
        sizes = groups.get_group((row.venue, row.key_name))
        assert row.p50 <= row.p90 <= row.p99 <= row.max_qty == sizes.max()
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_rank(estimate, sizes, quantile, 0.005)


def test_distinct_trades(spark, large):
    raw_trades_pdf = (
        run_reference_sql("archived_trade_copies", large)
        .to_pandas()
        .dropna(subset="ts")
    )
    raw_trades_pdf["period"] = (
        raw_trades_pdf.ts - pd.Timedelta(hours=16)
    ).dt.date.astype(str)
    groups = append_total_rows(raw_trades_pdf, "period").groupby(["venue", "period"])
    estimates = plans.approx_distinct_trades(spark, large).collect()
    assert {
        (row.venue, row.period): row.landed_rows for row in estimates
    } == groups.size().to_dict()
    for row in estimates:
        group_pdf = groups.get_group((row.venue, row.period))
        assert row.distinct_trades == pytest.approx(
            len(group_pdf.drop_duplicates(["key_name", "trade_id"])), 0.02, 2
        )
        assert row.active_pairs == pytest.approx(group_pdf.key_name.nunique(), 0.02, 2)


def test_busiest_pairs(spark, large):
    counts = (
        run_reference_sql("archived_trade_copies", large)
        .to_pandas()
        .groupby(["venue", "key_name"])
        .size()
    )
    shares = counts / counts.groupby("venue").transform("sum")
    estimates = {
        (row.venue, row.key_name): row
        for row in plans.approx_busiest_pairs(spark, large).collect()
    }
    assert (
        set(shares[shares >= 0.01].index)
        <= set(estimates)
        <= set(shares[shares >= 0.005].index)
    )
    for key, row in estimates.items():
        assert row.venue_rows == counts[row.venue].sum()
        assert abs(row.estimated_rows - counts[key]) <= 0.0025 * row.venue_rows


def test_finds_frequent_pair_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'busy' WHEN id % 250 = 1 THEN 'modest' ELSE string(id) END"
    raw_trades_df = spark.range(300_000).selectExpr(
        "'anchor' AS venue", f"{key_expr} AS key_name"
    )
    assert collect_sorted_rows(find_frequent_pairs(raw_trades_df)) == [
        ("anchor", "busy", pytest.approx(3000, abs=120), 300_000)
    ]
