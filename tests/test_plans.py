"""Checks on the physical plan properties that the queries need in order to scale."""

import re
from collections import Counter

import pytest

from twintape import plans

from tests.support import executed_scans

LAZY_QUERIES = [
    plans.repair_audit,
    plans.repair_by_blame,
    plans.resample_aligned,
    plans.calendar_gaps,
    plans.threshold_sweep,
    plans.trailing_deviation_flags,
    plans.venue_incident_days,
    plans.venue_volume_share,
    plans.most_divergent_pairs,
    plans.merged_backfill_plan,
    plans.trades_against_candles,
    plans.trade_id_gaps,
    plans.cross_venue_trade_deviation,
]


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain(query):
        query(spark, small).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_unaggregated_single_partition(
    plan_of, query
):
    plan = plan_of(query)
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"SinglePartition.*\n(.*)", plan)
    )


def test_repair_shuffles_four_times(plan_of):
    """Expect one shuffle per venue to deduplicate, one to aggregate sessions, and one by pair for all windows."""
    plan = plan_of(plans.repair_anomalies)
    assert plan.count("Exchange") == 4
    assert len(re.findall(r"Exchange.*\n.*partial_max\(struct\(page_no", plan)) == 2


@pytest.mark.parametrize(
    "query",
    [plans.returns_and_volatility, plans.repair_until_stable, plans.deviation_stats],
)
def test_downstream_steps_reuse_partitioning_by_pair(plan_of, query):
    assert plan_of(query).count("Exchange") == 4


def test_calendar_gaps_prunes_price_columns(plan_of):
    read_schemas = set(re.findall(r"ReadSchema: (\S+)", plan_of(plans.calendar_gaps)))
    assert read_schemas == {
        "struct<symbol:string,time_ms:bigint>",
        "struct<symbol:string,time_iso:string>",
    }


def test_latest_trades_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 1000, Partial", plan_of(plans.latest_trades))


@pytest.mark.parametrize(
    "query",
    [
        plans.full_history_export,
        plans.merge_candle_pages,
        plans.repaired_history_table,
        plans.reconciled_panel,
        plans.build_panel,
        plans.trailing_deviation_flags,
    ],
)
def test_job_scans_each_input_once(spark, tiny, query):
    with executed_scans(spark) as scans:
        query(spark, tiny).collect()
    assert set(Counter(paths[0] for paths in scans if tiny in paths[0]).values()) == {1}


def test_target_candle_row_numbering_needs_no_scratch_table(plan_of):
    assert "scratch" not in plan_of(plans.target_daily_candles)
