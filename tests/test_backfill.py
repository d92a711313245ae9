"""Tests for backfill window planning and paginated ingestion from mock venues."""

import json
import uuid
from datetime import UTC
from pathlib import Path

import pytest

from twintape import plans
from twintape.plans.backfill import ingest_histories
from twintape.settings import TARGET
from twintape.sources.bars import get_latest_page_bars
from twintape.sources.fetch import PagingConfig, make_function_source
from twintape.storage.table import Table

from tests.support import (
    SimulatedFailure,
    make_timestamp,
    epoch_ms,
    make_df,
    iso,
    write_input_file,
    make_page_row,
    collect_sorted_rows,
)

FULL, SHORT = [[]] * 200, [[]] * 199
SEQUENTIAL_PAGING = PagingConfig(first_wave=1, largest_wave=1)


def read_output_table(spark, output_dir, name):
    return Table(spark, f"{output_dir}/{name}").read()


def test_windows_cover_requested_range_exactly(spark, landing):
    requests = [
        (1, "anchor", "A/B", make_timestamp(1, 0.5), make_timestamp(1, 2001)),
        (2, "target", "A-B", make_timestamp(0), make_timestamp(250)),
        (3, "target", "A-B", make_timestamp(100), make_timestamp(300)),
        (4, "anchor", "A/B", make_timestamp(2), make_timestamp(1)),
        (5, "anchor", "A/B", make_timestamp(1), make_timestamp(1)),
        (6, "anchor", "A/B", None, make_timestamp(1)),
        (7, "other", "A/B", make_timestamp(1), make_timestamp(2)),
    ]
    write_input_file(landing, "backfill_requests", requests)
    assert collect_sorted_rows(
        plans.plan_backfill_pages(spark, landing).drop("venue", "symbol")
    ) == [
        (1, 0, make_timestamp(1, 0.5), make_timestamp(1, 2000.5)),
        (1, 1, make_timestamp(1, 2000.5), make_timestamp(1, 2001)),
        (2, 0, make_timestamp(50), make_timestamp(250)),
        (2, 1, make_timestamp(0), make_timestamp(50)),
        (3, 0, make_timestamp(100), make_timestamp(300)),
    ]


def test_merges_overlapping_and_adjacent_requests(spark, landing):
    intervals = [(1, 50), (1, 50), (2, 3), (50, 60), (61, 62), (90, 80)]
    write_input_file(
        landing,
        "backfill_requests",
        [
            (n, "anchor", "A/B", make_timestamp(start), make_timestamp(end))
            for n, (start, end) in enumerate(intervals)
        ],
    )
    assert collect_sorted_rows(
        plans.merged_backfill_plan(spark, landing),
        "window_start",
        "window_end",
        "requests",
    ) == [
        (make_timestamp(1), make_timestamp(60), 4),
        (make_timestamp(61), make_timestamp(62), 1),
    ]


def test_refetch_plan_groups_nearby_gaps_and_splits_long_gaps(spark, landing):
    write_input_file(landing, "anchor_bars", [])
    write_input_file(
        landing,
        "target_bars",
        [(n, "A-B", 0, iso(make_timestamp(n, 16)), *["1"] * 5) for n in (1, 3, 6, 300)],
    )
    assert collect_sorted_rows(plans.gap_refetch_plan(spark, landing)) == [
        ("target", "A-B", make_timestamp(2, 16), make_timestamp(43, 16), 3, 39),
        ("target", "A-B", make_timestamp(43, 16), make_timestamp(243, 16), 1, 200),
        ("target", "A-B", make_timestamp(243, 16), make_timestamp(300, 16), 1, 57),
    ]


@pytest.mark.parametrize(
    ("paging", "short_history"),
    [
        (PagingConfig(), (2, 399, "short_page", 1)),
        (SEQUENTIAL_PAGING, (2, 399, "short_page", 1)),
        (PagingConfig(stop_at_short_page=False, first_wave=2), (3, 599, "no_page", 0)),
    ],
)
def test_pagination_stop_conditions(spark, landing, out, paging, short_history):
    # The malformed response bodies are synthetic.
    attempts = [
        *(
            ("short", 0, "<html>"),
            ("short", 0, FULL),
            ("short", 0, []),
            ("short", 1, SHORT),
            ("short", 2, FULL),
        ),
        *(
            ("failing", 0, FULL),
            ("failing", 1, None),
            ("failing", 2, []),
            ("failing", 3, "[1]"),
        ),
        ("late", 1, FULL),
    ]
    write_input_file(
        landing,
        "candle_pages",
        [make_page_row(n, "target", *attempt) for n, attempt in enumerate(attempts)],
    )
    assert collect_sorted_rows(
        plans.candle_backfill(spark, landing, out, paging=paging).drop("venue")
    ) == [
        ("failing", 1, 200, "failed", 1),
        ("late", 0, 0, "no_page", 1),
        ("short", *short_history),
    ]
    assert collect_sorted_rows(read_output_table(spark, out, "failed_requests")) == [
        ("target", "failing", 1)
    ]


def test_ingested_pages_parse_like_recorded_pages(spark, landing, out):
    write_input_file(
        landing,
        "candle_pages",
        [make_page_row(1, "target", "A-B", 0, [[iso(make_timestamp(1, 16)), "7"]])],
    )
    plans.candle_backfill(spark, landing, out)
    assert collect_sorted_rows(
        get_latest_page_bars(read_output_table(spark, out, "landed_pages"), TARGET),
        "ts",
        "open",
    ) == [(make_timestamp(1), 7.0)]


def test_restart_does_not_refetch_committed_pages(spark, tmp_path, out, stop_before):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def fetch(venue, symbol, page_no):
        Path(call_log_dir, f"{symbol} {page_no} {uuid.uuid4().hex}").touch()
        if symbol == "down":
            raise ConnectionError
        return json.dumps([FULL, FULL, SHORT][page_no])

    histories = make_df(
        [("target", "up"), ("target", "down")], "venue string, symbol string"
    )
    source = make_function_source(fetch, connections=2)
    stop_before("landed_pages/v000002")
    with pytest.raises(SimulatedFailure):
        ingest_histories(histories, source, out, SEQUENTIAL_PAGING)
    for _ in range(2):
        report = ingest_histories(histories, source, out, SEQUENTIAL_PAGING)
        assert collect_sorted_rows(report) == [
            ("target", "down", 0, 0, "failed"),
            ("target", "up", 3, 599, "short_page"),
        ]

    landed_pages = collect_sorted_rows(
        read_output_table(spark, out, "landed_pages"), "page_no", "body"
    )
    assert landed_pages == list(enumerate(map(json.dumps, [FULL, FULL, SHORT])))
    assert [
        len(list(call_log_dir.glob(f"up {page_no} *"))) for page_no in range(4)
    ] == [1, 2, 1, 0]


@pytest.mark.parametrize("paging", [PagingConfig(), PagingConfig(first_wave=16)])
def test_stops_fetching_after_short_page(tmp_path, out, paging):
    def fetch(venue, symbol, page_no):
        Path(tmp_path, f"call {symbol} {page_no} {uuid.uuid4().hex}").touch()
        return json.dumps(FULL if page_no < int(symbol) else SHORT)

    histories = make_df(
        [("target", "0"), ("target", "2")], "venue string, symbol string"
    )
    ingest_histories(histories, make_function_source(fetch, connections=1), out, paging)
    assert sorted(call.name[5:8] for call in tmp_path.glob("call *")) == [
        "0 0",
        "2 0",
        "2 1",
        "2 2",
    ]


def test_window_backfill_fills_gap_and_retries_only_failed_windows_on_restart(
    spark, tmp_path, landing, out, stop_before
):
    write_input_file(
        landing,
        "anchor_bars",
        [(n, "A/B", 0, epoch_ms(make_timestamp(n, 16)), *[1.0] * 5) for n in (1, 4)],
    )
    write_input_file(landing, "target_bars", [])
    write_input_file(
        landing,
        "backfill_requests",
        [(n, "target", "DOWN", make_timestamp(1), make_timestamp(2)) for n in (1, 2)],
    )

    def fetch(venue, symbol, start, end):
        Path(tmp_path, f"call {venue} {uuid.uuid4().hex}").touch()
        start_ms, end_ms = (
            int(ts.replace(tzinfo=UTC).timestamp() * 1000) for ts in (start, end)
        )
        bars = [[ms, 2, 2, 2, 2, 2] for ms in range(start_ms, end_ms, 14_400_000)]
        # The malformed response body is synthetic.
        return "<html>" if symbol == "DOWN" else json.dumps(bars)

    source = make_function_source(fetch, connections=2, tries=1)
    stop_before("bars/v000002")
    with pytest.raises(SimulatedFailure):
        plans.window_backfill(spark, landing, out, source)
    assert collect_sorted_rows(plans.window_backfill(spark, landing, out, source)) == [
        ("anchor", "AB", 1, 0, 12, 12, 0, 14, 2),
        ("target", "DOWN", 1, 1, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(read_output_table(spark, out, "failed_windows")) == [
        ("target", "DOWN", make_timestamp(1), make_timestamp(2))
    ]
    assert [
        len(list(tmp_path.glob(f"call {venue} *"))) for venue in ("anchor", "target")
    ] == [1, 2]


@pytest.mark.parametrize(
    ("stop", "wanted"), [(False, (4, 1, 206)), (True, (2, 0, 205))]
)
def test_window_backfill_optionally_stops_at_first_short_page(
    spark, landing, stop, wanted
):
    for table in ("anchor_bars", "target_bars"):
        write_input_file(landing, table, [])
    write_input_file(
        landing,
        "backfill_requests",
        [(1, "target", "A-B", make_timestamp(0), make_timestamp(800))],
    )
    write_input_file(
        landing,
        "candle_pages",
        [
            make_page_row(
                1,
                "target",
                "A-B",
                0,
                [[iso(make_timestamp(n, 16)), "1"] for n in (1, *range(595, 800))],
            )
        ],
    )
    report = plans.window_backfill(spark, landing, stop_at_short_page=stop)
    assert collect_sorted_rows(report, "windows", "empty_windows", "inserted") == [
        wanted
    ]


@pytest.mark.parametrize(("last_close", "updated"), [(1, 0), (2, 1)])
def test_backfill_rewrites_only_partitions_with_updated_bars(
    spark, landing, out, last_close, updated
):
    existing_days = [day_number for day_number in range(1, 41) if day_number != 2]
    write_input_file(
        landing,
        "anchor_bars",
        [
            (n, "A/B", 0, epoch_ms(make_timestamp(n, 16)), *[1.0] * 5)
            for n in existing_days
        ],
    )
    write_input_file(landing, "target_bars", [])
    write_input_file(
        landing,
        "backfill_requests",
        [(1, "anchor", "A/B", make_timestamp(40), make_timestamp(41))],
    )
    bars = [
        [epoch_ms(make_timestamp(2, 16)), 1, 1, 1, 1, 1],
        [epoch_ms(make_timestamp(40, 16)), 1, 1, 1, last_close, 1],
    ]
    write_input_file(
        landing, "candle_pages", [make_page_row(1, "anchor", "A/B", 0, bars)]
    )
    assert collect_sorted_rows(plans.window_backfill(spark, landing, out)) == [
        ("anchor", "AB", 2, 0, 2, 1, updated, 40, 1)
    ]
    original_files = [
        file
        for file in read_output_table(spark, out, "bars").inputFiles()
        if "/v000001/" in file
    ]
    assert (
        sorted(Path(file).parent.name for file in original_files)
        == ["part=2023-01", "part=2023-02"][: 2 - updated]
    )
