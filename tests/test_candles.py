"""Tests for daily candle aggregation, alignment and data quality checks."""

import random

import pytest
from pyspark.sql import functions as F

from twintape.operators import quality
from twintape.operators.align import align, join_venues
from twintape.operators.diagnosis import evaluate_session_offsets
from twintape.operators.intervals import merge_intervals
from twintape.operators.resample import (
    fill_missing_days,
    resample_paired,
    aggregate_session_candles,
)
from twintape.settings import ANCHOR, Rules
from twintape.sources.bars import archived_bars

from tests.support import BARS_SCHEMA, make_timestamp, day, make_df, collect_sorted_rows


def make_bar_row(ts, price=1.0, volume=1.0):
    return "AB", ts, price, price, price, price, volume


@pytest.mark.parametrize("session_hour", [0, 5, 16])
def test_deduplication_keeps_latest_version_of_on_and_off_grid_bars(session_hour):
    rng = random.Random(session_hour)
    rows = [
        (
            *make_bar_row(
                make_timestamp(1, rng.randrange(100) / 2), rng.choice([None, float(n)])
            ),
            rng.randrange(3),
            n,
        )
        for n in range(400)
    ]
    latest_by_ts = {row[1]: row[:-2] for row in sorted(rows, key=lambda row: row[-2:])}
    deduplicated_df = archived_bars(
        make_df(rows, f"{BARS_SCHEMA}, page_no int, bar_id bigint"),
        ANCHOR,
        Rules(session_hour),
    )
    assert collect_sorted_rows(deduplicated_df) == [
        latest_by_ts[ts] for ts in sorted(latest_by_ts)
    ]


def test_sessions_skip_nulls_and_fill_missing_days():
    bars = [
        ("AB", make_timestamp(1, 16), None, 5.0, 2.0, 3.0, None),
        ("AB", make_timestamp(2, 1), 0.0, 9.0, 0.0, 4.0, 2.0),
        ("AB", make_timestamp(2, 12), 7.0, None, 1.0, None, 3.0),
        make_bar_row(make_timestamp(3, 16), None, None),
    ]
    assert collect_sorted_rows(
        fill_missing_days(aggregate_session_candles(make_df(bars, BARS_SCHEMA)))
    ) == [
        ("AB", day(1), 0.0, 9.0, 0.0, 4.0, 5.0, 3),
        ("AB", day(2), None, None, None, None, 0.0, 0),
        ("AB", day(3), None, None, None, None, 0.0, 1),
    ]


def test_session_hour_is_configurable():
    bars = make_df(
        [
            make_bar_row(make_timestamp(1, 4)),
            make_bar_row(make_timestamp(1, 8)),
            make_bar_row(make_timestamp(1, 20)),
        ],
        BARS_SCHEMA,
    )
    assert collect_sorted_rows(
        aggregate_session_candles(bars, Rules(session_hour=8)), "ts", "bars"
    ) == [(make_timestamp(0), 1), (make_timestamp(1), 2)]


def test_alignment_keeps_anchor_gap_days_and_drops_target_gap_days():
    sessions = aggregate_session_candles(
        make_df(
            [
                make_bar_row(make_timestamp(2, 16)),
                make_bar_row(make_timestamp(4, 16)),
                make_bar_row(make_timestamp(5, 16)),
            ],
            BARS_SCHEMA,
        )
    )
    target = [
        make_bar_row(make_timestamp(1)),
        make_bar_row(make_timestamp(2), 0.123456785001),
        make_bar_row(make_timestamp(3)),
        make_bar_row(make_timestamp(4, 8)),
        make_bar_row(make_timestamp(5), None),
        make_bar_row(make_timestamp(6)),
    ]
    assert collect_sorted_rows(
        align(sessions, make_df(target, BARS_SCHEMA)),
        "day",
        "close_anchor",
        "volume_anchor",
        "close_target",
    ) == [
        (day(2), 1.0, 1.0, 0.12345679),
        (day(3), None, 0.0, 1.0),
        (day(5), 1.0, 1.0, None),
    ]


def test_resampling_fills_empty_periods_and_preserves_total_volume():
    anchor = make_df(
        [make_bar_row(make_timestamp(1), 1.0), make_bar_row(make_timestamp(2), 2.0)],
        BARS_SCHEMA,
    )
    target = make_df([make_bar_row(make_timestamp(300, 8), 3.0, 5.0)], BARS_SCHEMA)
    periods = (
        resample_paired(join_venues(anchor, target), ["week", "month"])
        .toPandas()
        .sort_values("period_start")
    )
    months, weeks = (periods[periods.width == width] for width in ("month", "week"))
    assert [start.month for start in months.period_start] == list(range(1, 11))
    assert list(weeks.period_start) == [
        day(day_number) for day_number in range(-5, 300, 7)
    ]
    assert (months.open_anchor.iloc[0], months.close_anchor.iloc[0]) == (1.0, 2.0)
    assert periods.groupby("width")[
        ["volume_anchor", "volume_target"]
    ].sum().values.tolist() == [[2, 5], [2, 5]]


def test_date_gaps_count_days_available_on_other_venue():
    venue_days = [("anchor", n) for n in (1, 1, 6, 7)] + [
        ("target", n) for n in (3, 4, 9)
    ]
    days_df = make_df(
        [(venue, "AB", day(n)) for venue, n in venue_days],
        "venue string, key_name string, day date",
    )
    assert collect_sorted_rows(quality.find_date_gaps(days_df)) == [
        ("anchor", "AB", day(2), day(5), 4, 2),
        ("target", "AB", day(5), day(8), 4, 2),
    ]


def test_merge_intervals_returns_maximal_contiguous_ranges():
    rng = random.Random(1)
    intervals = [
        ("AB", start, start + rng.randrange(9))
        for start in rng.choices(range(300), k=60)
    ] * 2
    covered = {point for _, start, end in intervals for point in range(start, end + 1)}
    starts, ends = (
        sorted(point for point in covered if point + step not in covered)
        for step in (-1, 1)
    )
    intervals_df = make_df(intervals, "key_name string, start int, end int")
    merged_rows = collect_sorted_rows(
        merge_intervals(intervals_df, ["key_name"], "start", "end", 1, F.count("*"))
    )
    assert [(start, end) for _, start, end, _ in merged_rows] == list(
        zip(starts, ends, strict=True)
    )
    assert sum(count for *_, count in merged_rows) == len(intervals)


def test_flat_price_run_ends_at_gap_null_or_price_change():
    prices = {1: 0.0, 2: 0.0, 3: 5.0, 4: 5.0, 6: 5.0, 7: None, 8: 5.0}
    target = make_df(
        [make_bar_row(make_timestamp(n), price) for n, price in prices.items()],
        BARS_SCHEMA,
    )
    assert collect_sorted_rows(
        quality.find_flat_price_runs(
            target, make_df([make_bar_row(make_timestamp(4), volume=7.0)], BARS_SCHEMA)
        )
    ) == [
        ("AB", day(1), day(2), 2, 0.0, 2.0, 0.0),
        ("AB", day(3), day(4), 2, 5.0, 2.0, 7.0),
    ]


def test_detects_target_session_offset():
    start_hours = [hours + delay for hours in range(0, 240, 4) for delay in (0.5, 0)]
    anchor = make_df(
        [
            make_bar_row(make_timestamp(1, hours), 100.0 + hours)
            for hours in start_hours
        ],
        BARS_SCHEMA,
    )
    target_closing_at_eight = make_df(
        [make_bar_row(make_timestamp(n), 100.0 + 24 * n + 4.5) for n in range(1, 9)],
        BARS_SCHEMA,
    )
    best_offset_df = evaluate_session_offsets(anchor, target_closing_at_eight).where(
        "is_best"
    )
    assert collect_sorted_rows(
        best_offset_df, "offset_hours", "days", "median_dev"
    ) == [(8, 8, 0.0)]
