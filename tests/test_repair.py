"""Tests for scoring and repair, using constant price histories with injected spikes."""

import random
import statistics

import pytest

from twintape import plans
from twintape.operators import blame, iterative, scoring
from twintape.operators.repair import repair_prices, find_repair_side_effects
from twintape.operators.resample import trim_head
from twintape.settings import Rules

from tests.support import (
    ALIGNED_SCHEMA,
    assert_same_rows,
    day,
    make_df,
    collect_sorted_rows,
    make_constant_history,
)

NO_MIN_HISTORY_RULES = Rules(min_history=0, trim=0)
SIX_DAYS = range(10, 70, 10)
SEVEN_DAYS = range(10, 80, 10)

# Each case maps to (input overrides, expected overrides), both applied to a constant history.
CASES = {
    "nothing to repair": ({}, {}),
    "open takes the previous close": (
        {"open_target": {10: 150}},
        {"open_target": {10: 105}},
    ),
    "close takes the next open": (
        {"close_target": {10: 150}},
        {"close_target": {10: 100}},
    ),
    "high is lowered": ({"high_target": {10: 200}}, {}),
    "low is raised": ({"low_target": {10: 40}}, {}),
    "high is never raised": ({"high_target": {10: 106}},) * 2,
    "low is never lowered": ({"low_target": {10: 99}},) * 2,
    "a bad close spreads to a bad open": (
        {"close_target": {10: 150}, "open_target": {11: 160}},
        {"close_target": {10: 150}, "open_target": {11: 150}},
    ),
    "first open has no source": ({"open_target": {1: 150}}, {"open_target": {1: None}}),
    "last close has no source": (
        {"close_target": {400: 150}},
        {"close_target": {400: None}},
    ),
    "a missing source stays missing": (
        {"close_target": {9: None}, "open_target": {10: 150}},
        {"close_target": {9: None}, "open_target": {10: None}},
    ),
    "an anchor spike changes the target": (
        {"open_anchor": {10: 150}},
        {"open_anchor": {10: 150}, "open_target": {10: 105}},
    ),
    "zero on both venues is no deviation": (
        {"open_anchor": {10: 0}, "open_target": {10: 0}},
    )
    * 2,
    "volume is never scored": ({"volume_target": {10: 1e9}},) * 2,
    "58 days can't reach the threshold": ({"days": 58, "open_target": {10: 150}},) * 2,
    "59 days can": (
        {"days": 59, "open_target": {10: 150}},
        {"days": 59, "open_target": {10: 105}},
    ),
    "six equal spikes stand out": ({"high_target": dict.fromkeys(SIX_DAYS, 150)}, {}),
    "seven mask each other": ({"high_target": dict.fromkeys(SEVEN_DAYS, 150)},) * 2,
}

REPAIR_IMPLEMENTATIONS = {
    "in Spark": lambda aligned_df: repair_prices(aligned_df, NO_MIN_HISTORY_RULES),
    "on arrays": lambda aligned_df: iterative.repair_until_converged(
        aligned_df, NO_MIN_HISTORY_RULES, max_passes=1
    ).drop("passes"),
}


def make_histories_df(**overrides_by_pair):
    return make_df(
        [
            row
            for name, overrides in overrides_by_pair.items()
            for row in make_constant_history(name, **overrides)
        ],
        ALIGNED_SCHEMA,
    )


@pytest.fixture(scope="module", params=REPAIR_IMPLEMENTATIONS)
def repaired(request):
    return collect_sorted_rows(
        REPAIR_IMPLEMENTATIONS[request.param](
            make_histories_df(
                **{name: overrides for name, (overrides, _) in CASES.items()}
            )
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_repair_rules(repaired, case):
    assert [row for row in repaired if row[0] == case] == make_constant_history(
        case, **CASES[case][1]
    )


def test_trim_runs_after_min_history_check_and_repair():
    aligned_df = make_histories_df(
        short={"days": 366},
        long={"days": 367, "close_target": {3: 104}, "open_target": {4: 150}},
    )
    assert (
        collect_sorted_rows(repair_prices(aligned_df))
        == make_constant_history("long", 367, open_target={4: 104})[3:]
    )


def test_reports_repair_side_effects():
    overrides = {
        "close_target": {3: 150, 400: 150},
        "open_target": {4: 160},
        "high_target": {20: 106},
    }
    assert collect_sorted_rows(
        find_repair_side_effects(make_histories_df(AB=overrides)), "day", "issue"
    ) == [
        (day(4), "outside_range"),
        (day(4), "spread"),
        (day(20), "flag_kept"),
        (day(400), "nulled"),
    ]


def test_constant_deviations_have_zero_stddev_and_null_z_score():
    aligned_df = make_histories_df(
        AB={"open_target": dict.fromkeys(range(1, 401), 100.7)}, CD={"days": 1}
    ).repartition(7)
    stats_df = scoring.summarize_deviations(aligned_df).filter("field = 'open'")
    assert collect_sorted_rows(stats_df, "key_name", "n", "std_dev") == [
        ("AB", 400, 0.0),
        ("CD", 1, None),
    ]
    assert (
        scoring.unpivot_scores(scoring.score(aligned_df))
        .filter("z IS NOT NULL OR flagged")
        .isEmpty()
    )
    assert iterative.remove_outliers_iteratively(aligned_df).isEmpty()


def test_masked_outliers_are_removed_in_successive_passes():
    aligned_df = make_histories_df(AB={"high_target": {10: 900, 20: 125, 30: 111}})
    assert collect_sorted_rows(
        iterative.remove_outliers_iteratively(aligned_df), "day", "round_no"
    ) == [(day(10), 1), (day(20), 2), (day(30), 3)]
    assert collect_sorted_rows(iterative.repair_until_converged(aligned_df)) == [
        (*row, 3) for row in make_constant_history("AB")[3:]
    ]


def test_repair_until_stable_matches_repeated_single_pass_repair(spark, small):
    current_rows = collect_sorted_rows(
        repair_prices(plans.align_venues(spark, small), Rules(threshold=1e9, trim=0))
    )
    passes_by_pair = dict.fromkeys((row[0] for row in current_rows), 0)
    for _ in range(20):
        next_rows = collect_sorted_rows(
            repair_prices(make_df(current_rows, ALIGNED_SCHEMA), NO_MIN_HISTORY_RULES)
        )
        if next_rows == current_rows:
            break
        for key_name in {row[0] for row in set(next_rows) - set(current_rows)}:
            passes_by_pair[key_name] += 1
        current_rows = next_rows
    assert max(passes_by_pair.values()) > 2
    expected_df = make_df(
        [(*row, passes_by_pair[row[0]]) for row in current_rows],
        f"{ALIGNED_SCHEMA}, passes int",
    )
    assert_same_rows(plans.repair_until_stable(spark, small), trim_head(expected_df, 3))


def test_trailing_scores_keep_precision_after_large_deviation_leaves_window():
    rng = random.Random(1)
    closes = {n: 105 + rng.random() * 1e-7 for n in range(1, 501)} | {
        5: 0,
        450: 105.00001,
    }
    deviations = {
        n: 2 * abs(105 - close) / (105 + close) for n, close in closes.items()
    }
    window_deviations = [deviations[n] for n in range(450 - 366, 450)]
    expected_z = (
        deviations[450] - statistics.fmean(window_deviations)
    ) / statistics.stdev(window_deviations)

    scored_df = scoring.score(
        make_histories_df(
            AB={"days": 500, "close_target": closes, "open_target": {200: 150}}
        )
    )
    outliers_df = scoring.find_trailing_outliers(scored_df)
    assert collect_sorted_rows(
        outliers_df, "day", "n", "z", "flagged_in_hindsight"
    ) == [(day(450), 366, pytest.approx(expected_z), False)]


def test_attributes_anomaly_to_venue_that_deviates_from_baseline():
    overrides = {
        "open_anchor": {1: 150},
        "close_target": {20: 150},
        "low_anchor": {30: 80},
        "low_target": {30: 100},
    }
    assert collect_sorted_rows(
        blame.attribute_anomalies(scoring.score(make_histories_df(AB=overrides))),
        "field",
        "baseline",
        "blamed",
    ) == [
        ("close", 105.0, "target"),
        ("low", 90.0, "unclear"),
        ("open", 100.0, "anchor"),
    ]


def test_attribution_based_repair_avoids_standard_repair_side_effects():
    anchor_spike = {"open_anchor": {30: 150}}
    overrides = {
        "close_target": {10: 150, 400: 150},
        "open_target": {11: 160},
        **anchor_spike,
    }
    repaired_rows = collect_sorted_rows(
        blame.repair_attributed_anomalies(
            scoring.score(make_histories_df(AB=overrides))
        )
    )
    assert [row[:-1] for row in repaired_rows] == make_constant_history(
        "AB", **anchor_spike
    )
    assert {row[1]: row[-1] for row in repaired_rows if row[-1]} == {
        day(10): 1,
        day(11): 1,
        day(400): 1,
    }
