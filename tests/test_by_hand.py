"""End-to-end job tests on a small market dataset with hand-calculated expected results."""

import hashlib
from datetime import datetime
from math import log, sqrt

import pytest
from pytest import approx

from twintape import plans, streaming
from twintape.operators.filling import fill_gaps
from twintape.settings import Rules

from tests.support import (
    ALIGNED_SCHEMA,
    BARS_SCHEMA,
    make_timestamp,
    make_catalogue_row,
    day,
    epoch_ms,
    make_df,
    iso,
    write_input_file,
    collect_sorted_rows,
)

RULES = Rules(min_history=4, trim=0)

# Close prices by day. Every candle has open 5, high 100 and low 1, with volume 1 on the anchor and 3 on the target.
ANCHOR_CLOSES = {
    "X/A": {1: 10, 2: 20, 3: 10, 5: 40, 6: 40},
    "X/B": {1: 2},
    "B/A": {1: 4},
}
TARGET_CLOSES = {
    "X-A": {1: 10, 2: 40, 3: 10, 4: 30, 6: 60},
    "X-B": {1: 2},
    "B-A": {1: 0},
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("market"))
    anchor, target = (
        [
            (symbol, day_number, close)
            for symbol, closes in venue_closes.items()
            for day_number, close in closes.items()
        ]
        for venue_closes in (ANCHOR_CLOSES, TARGET_CLOSES)
    )
    anchor = [
        (symbol, 1, epoch_ms(make_timestamp(day_number, 16)), 5, 100, 1, close, 1)
        for symbol, day_number, close in anchor
    ]
    anchor += [anchor[0], ("X/A", 0, epoch_ms(make_timestamp(1, 16)), 5, 100, 1, 11, 7)]
    target = [
        (
            symbol,
            0,
            iso(make_timestamp(day_number, 16)),
            "5",
            "100",
            "1",
            str(close),
            "3",
        )
        for symbol, day_number, close in target
    ]
    target += [("X-A", 0, iso(make_timestamp(2, 8)), "9", "9", "9", "9", "0")]
    target += [("OLD", 0, "1969-12-31T16:00:00.000Z", *["1"] * 5)] * 2
    write_input_file(
        data_dir, "anchor_bars", [(bar_id, *bar) for bar_id, bar in enumerate(anchor)]
    )
    write_input_file(
        data_dir, "target_bars", [(bar_id, *bar) for bar_id, bar in enumerate(target)]
    )
    catalogue_rows = [
        make_catalogue_row(1, "anchor", 1, [*ANCHOR_CLOSES, "C/DE"]),
        make_catalogue_row(2, "target", 1, [*TARGET_CLOSES, "CD-E"]),
    ]
    write_input_file(data_dir, "catalogue_pages", catalogue_rows)
    reviews = [(1, True), (1, False), (2, True), (2, None), (5, True), (6, True)]
    write_input_file(
        data_dir,
        "bar_reviews",
        [
            (n, "X-A", day(day_number), is_bad)
            for n, (day_number, is_bad) in enumerate(reviews)
        ],
    )
    return data_dir


def write_input_trades(data_dir, anchor_trades, target_trades):
    """Write (timestamp, price, quantity) trades for one pair on both venues.

    Anchor trades with odd IDs are buys; the first has no side and is written twice. All target trades are buys.
    """
    sides = ({0: None}.get(n, n % 2 == 0) for n in range(len(anchor_trades)))
    rows = [
        (n, "AB", price, qty, 0, epoch_ms(ts), next(sides), True)
        for n, (ts, price, qty) in enumerate(anchor_trades)
    ]
    write_input_file(data_dir, "anchor_trades", rows + rows[:1])
    write_input_file(
        data_dir,
        "target_trades",
        [
            (n, "AB", iso(ts), price, qty, "buy")
            for n, (ts, price, qty) in enumerate(target_trades)
        ],
    )


def test_outer_alignment_matches_filled_days_and_leaves_off_grid_bars_unmatched(
    spark, market
):
    aligned_df = plans.align_venues_outer(spark, market).filter("key_name = 'XA'")
    assert collect_sorted_rows(
        aligned_df, "ts", "found_in", "close_anchor", "volume_anchor", "close_target"
    )[2:6] == [
        (make_timestamp(2, 8), "target", None, None, 9),
        (make_timestamp(3), "both", 10, 1, 10),
        (make_timestamp(4), "both", None, 0, 30),
        (make_timestamp(5), "anchor", 40, 1, None),
    ]


def test_target_archive_supports_pre_epoch_timestamps(spark, market):
    pre_epoch_df = plans.target_daily_candles(spark, market).filter("key_name = 'OLD'")
    assert collect_sorted_rows(pre_epoch_df, "ts", "row_no") == [
        (datetime(1969, 12, 31), 1)
    ]


def test_quality_report_counts_candle_issues(spark, market):
    report = plans.candle_quality_report(spark, market).filter(
        "key_name IN ('XA', 'BA')"
    )
    assert collect_sorted_rows(report) == [
        ("anchor", "BA", day(1), day(1), 1, 0, 0, 0, 0, 0),
        ("anchor", "XA", day(1), day(6), 6, 1, 0, 0, 1, 0),
        ("target", "BA", day(1), day(1), 1, 0, 1, 0, 0, 1),
        ("target", "XA", day(1), day(6), 6, 0, 0, 1, 1, 0),
    ]


def test_revisions_distinguish_duplicates_from_versions_and_exclude_pre_epoch_bars(
    spark, market
):
    assert collect_sorted_rows(plans.bar_revisions(spark, market)) == [
        ("anchor", "XA", make_timestamp(1, 16), 3, 2, 7, 8)
    ]


def test_mad_score_flags_outlier_missed_by_z_score(spark, market):
    """The close price deviations are 0, 2/3, 0 and 0.4, with z-scores of -0.82, 1.22, -0.82 and 0.41."""
    flags = plans.robust_deviation_flags(spark, market, rules=Rules(threshold=1.5))
    expected_stats = map(approx, (2 / 3, 0.2, 0.2, (2 / 3 - 0.2) / (1.4826 * 0.2)))
    assert collect_sorted_rows(flags) == [
        ("XA", day(2), "close", *expected_stats, False)
    ]


def test_threshold_sweep_uses_latest_review_labels_on_aligned_days(spark, market):
    assert collect_sorted_rows(
        plans.threshold_sweep(spark, market, thresholds=(0.5, 1.0, 2.0))
    ) == [
        (0.5, 3, 3, 1, 1, 1, 1),
        (1.0, 1, 1, 1, 1, 0, 1),
        (2.0, 0, 0, 0, 0, 0, 2),
    ]


def test_incidents_include_flagged_and_missing_days(spark, market):
    assert collect_sorted_rows(
        plans.venue_incident_days(spark, market, rules=Rules(threshold=1))
    ) == [
        (day(1), 3, 0, 0, 0, 0),
        (day(2), 1, 1, 0, 0, 1),
        (day(3), 1, 0, 0, 0, 0),
        (day(4), 1, 0, 1, 0, 1),
        (day(5), 1, 0, 0, 1, 1),
        (day(6), 1, 0, 0, 0, 0),
    ]


def test_consolidated_closes_are_weighted_by_volume(spark, market):
    candles = collect_sorted_rows(
        plans.consolidated_candles(spark, market, rules=RULES)
    )
    assert (candles[1], candles[3]) == (
        ("XA", day(2), 5, 100, 1, 35, 4, 2),
        ("XA", day(4), 5, 100, 1, 30, 3, 1),
    )


def test_turnover_counts_only_days_with_both_closes(spark, market):
    assert collect_sorted_rows(plans.venue_volume_share(spark, market)) == [
        (quote, month, 1, anchor, target, approx(target / (anchor + target)))
        for quote, anchor, target in [("A", 80, 360), ("B", 2, 6)]
        for month in ("2023-01", "all")
    ]


def test_divergence_skips_missing_closes(spark, market):
    ranked_df = plans.most_divergent_pairs(spark, market, rules=RULES)
    assert collect_sorted_rows(ranked_df) == [
        (day(1), "XA", 1, 4, approx(4 / 15), approx(2 / 3))
    ]


def test_returns_are_not_computed_across_gaps(spark, market):
    returns_df = plans.returns_and_volatility(spark, market, rules=RULES).filter(
        "venue = 'anchor'"
    )
    volatility = approx(sqrt(2) * log(2))
    assert collect_sorted_rows(returns_df.drop("venue", "key_name")) == [
        (day(1), None, None, 0),
        (day(2), approx(log(2)), None, 0),
        (day(3), approx(-log(2)), volatility, 0.5),
        (day(4), None, volatility, None),
        (day(6), None, volatility, 0),
    ]


def test_regression_slope_is_two_when_target_returns_are_twice_anchor_returns(
    spark, market
):
    assert collect_sorted_rows(
        plans.venue_return_regression(spark, market, rules=RULES)
    ) == [("XA", 2, *map(approx, (2, 0, 1)))]


def test_cross_rate_requires_three_positive_closes(spark, market):
    assert collect_sorted_rows(plans.cross_rate_check(spark, market)) == [
        ("anchor", "XA", "B", day(1), 10, 8, approx(2 / 9))
    ]


def test_fills_missing_days_from_other_venue(spark, market):
    filled_df = plans.gap_filled_history(spark, market, rules=RULES).filter(
        f"day BETWEEN '{day(4)}' AND '{day(5)}'"
    )
    assert collect_sorted_rows(
        filled_df, "venue", "day", "close", "volume", "origin"
    ) == [
        ("anchor", day(4), 30, 0, "other_venue"),
        ("anchor", day(5), 40, 1, "own"),
        ("target", day(4), 30, 3, "own"),
        ("target", day(5), 40, 0, "other_venue"),
    ]


def test_fill_gaps_applies_last_premium_and_forward_fills():
    closes = {1: (0, None), 2: (10, 0), 3: (10, 11), 4: (20, None), 7: (None, 5)}
    repaired_rows = [
        ("AB", day(day_number), *[anchor] * 4, 1, *[target] * 4, 3)
        for day_number, (anchor, target) in closes.items()
    ]
    filled_df = fill_gaps(
        make_df(repaired_rows, ALIGNED_SCHEMA),
        make_df([], BARS_SCHEMA.replace("ts timestamp_ntz", "day date")),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            filled_df.filter("venue = 'target'"), "day", "open", "origin"
        )
    ] == [
        (None, "none"),
        (10, "other_venue"),
        (11, "own"),
        (approx(22), "other_venue"),
        (approx(22), "carried"),
        (approx(22), "carried"),
        (5, "own"),
    ]


def test_candle_end_is_exclusive_and_trade_id_breaks_ties(spark, landing):
    last_ts_in_candle = make_timestamp(1, 4, milliseconds=-1)
    trades = [
        (make_timestamp(1), 10, 1),
        (make_timestamp(1), 40, 2),
        (last_ts_in_candle, 20, 5),
        (make_timestamp(1, 1), 99, 0),
        (make_timestamp(1, 4), 7, 1),
    ]
    write_input_trades(landing, trades, [])
    assert collect_sorted_rows(
        plans.trades_to_candles(spark, landing).drop("venue", "key_name")
    ) == [
        (make_timestamp(1), 10, 40, 10, 20, 8, 190 / 8, 2, 5, 3),
        (make_timestamp(1, 4), 7, 7, 7, 7, 1, 7, 0, 1, 1),
    ]


def test_off_market_flag_requires_five_trades_and_deviation_above_ten_percent(
    spark, landing
):
    five_trades = [(make_timestamp(1), price, 1) for price in (100, 100, 100, 110, 111)]
    four_trades = [(make_timestamp(2), p, 1) for p in (1, 1, 1, 50)]
    write_input_trades(landing, five_trades + four_trades, [])
    actual = collect_sorted_rows(
        plans.off_market_trades(spark, landing),
        "trade_id",
        "price",
        "market_price",
        "dev",
    )
    assert actual == [(4, 111, approx(100, rel=1e-4), approx(22 / 211, abs=1e-4))]


def test_minute_deviation_requires_valid_price_on_both_venues(spark, landing):
    anchor = [
        (make_timestamp(1), 7, 1),
        (make_timestamp(1, seconds=59), 10, None),
        (make_timestamp(1, minutes=1), 10, 1),
    ]
    write_input_trades(
        landing,
        anchor,
        [
            (make_timestamp(1), 9, 1),
            (make_timestamp(1), 30, 1),
            (make_timestamp(1, minutes=1), 0, 1),
        ],
    )
    assert collect_sorted_rows(streaming.stream_venue_deviation(spark, landing)) == [
        ("AB", make_timestamp(1), 10, 30, 2, 2, 1)
    ]


def test_lead_lag_detects_target_lagging_anchor_by_twenty_seconds(spark, landing):
    prices = [100 + n**3 % 7 for n in range(31)]
    anchor, target = (
        [
            (make_timestamp(1, seconds=10 * n + lag), price, 1)
            for n, price in enumerate(prices)
        ]
        for lag in (0, 29)
    )
    write_input_trades(
        landing, [*anchor, (make_timestamp(1, seconds=55), 900, 1)], target
    )
    actual = collect_sorted_rows(plans.venue_lead_lag(spark, landing).drop("key_name"))
    assert actual == [
        (lag, 30 - abs(lag - 20) // 10, 1 if lag == 20 else None)
        for lag in range(-60, 61, 10)
    ]
