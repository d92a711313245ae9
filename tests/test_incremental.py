"""A small batch applied to a large state scans and rewrites only the affected pair's partitions."""

import shutil
from pathlib import Path

import pytest

from twintape import plans, streaming
from twintape.settings import Rules
from twintape.sources.tables import SCHEMAS
from twintape.storage.editions import VersionedOutput
from twintape.storage.table import Table
from twintape.streaming.runner import Pace

from tests.support import (
    make_timestamp,
    epoch_ms,
    executed_scans,
    iso,
    write_input_file,
    make_page_row,
)

PAIRS = [f"P{n}" for n in range(12)]
DAYS = (-300, 1, 70)
NO_MIN_HISTORY_OPTIONS = {"rules": Rules(min_history=0, trim=0)}

# Per job: options, the batch's input table, and the expected (scanned, rewritten) partition counts for each table.
JOBS = {
    streaming.stream_repaired_candles: (
        NO_MIN_HISTORY_OPTIONS,
        "anchor_bars",
        {"bars": (2, 1), "candles": (1, 1)},
    ),
    streaming.stream_trade_ingest: ({}, "trade_pages", {"trades": (1, 1)}),
    streaming.stream_latest_trades: ({}, "anchor_trades", {"snapshot": (1, 1)}),
    streaming.stream_trading_bursts: (
        {},
        "anchor_trades",
        {"trades": (1, 1), "slots": (1, 1), "bursts": (1, 1)},
    ),
    plans.incremental_repair_refresh: (
        NO_MIN_HISTORY_OPTIONS,
        "candle_pages",
        {"pair_bars": (2, 1), "repaired": (1, 1)},
    ),
    plans.merge_trade_pages: ({}, "trade_pages", {"trades": (1, 1)}),
}


def records(base, day_number):
    """Return one row per input table for the given pair and day."""
    time_ms = epoch_ms(make_timestamp(day_number, 16))
    trade_id = (day_number + 300) * 100_000
    return {
        "anchor_bars": (day_number, f"{base}/X", 0, time_ms, *[1.0] * 5),
        "target_bars": (
            day_number,
            f"{base}-X",
            0,
            iso(make_timestamp(day_number, 16)),
            *["1"] * 5,
        ),
        "anchor_trades": (trade_id, f"{base}X", 1.0, 1.0, 1.0, time_ms, True, True),
        "trade_pages": make_page_row(
            day_number, "anchor", f"{base}X", 0, [{"id": trade_id, "time": time_ms}]
        ),
        "candle_pages": make_page_row(
            day_number, "anchor", f"{base}/X", 0, [[time_ms, 1, 1, 1, 1, 1]]
        ),
    }


@pytest.fixture
def market(landing):
    rows = [records(base, day_number) for base in PAIRS for day_number in DAYS]
    for table in SCHEMAS:
        write_input_file(
            landing,
            table,
            [row[table] for row in rows if table in row and table != "candle_pages"],
        )
    return landing


def count_partitions(paths, table):
    return len(
        {Path(path).name for path in paths if Path(path).match(f"{table}/v*/rows/*")}
    )


@pytest.mark.parametrize("job", JOBS)
def test_single_pair_batch_scans_and_rewrites_only_affected_partitions(
    spark, tmp_path, market, out, job
):
    options, input_table, expected = JOBS[job]
    job(spark, market, out, **options)
    initial_partitions = set(Path(out).rglob("part=*"))
    # Streaming jobs skip already processed files, whereas batch jobs merge every input page.
    input_dir = (
        market if job.__name__.startswith("stream") else str(tmp_path / "new_pages")
    )
    write_input_file(
        input_dir, input_table, [records(PAIRS[0], DAYS[-1] + 1)[input_table]]
    )
    with executed_scans(spark) as scans:
        job(spark, input_dir, out, **options)
    scanned = [path for scan in scans for path in scan]
    written = set(Path(out).rglob("part=*")) - initial_partitions
    assert {
        table: (count_partitions(scanned, table), count_partitions(written, table))
        for table in expected
    } == expected
    assert all(count_partitions(initial_partitions, table) >= 3 for table in expected)


def test_merging_unchanged_bars_writes_no_new_version(spark, market, out):
    write_input_file(
        market,
        "candle_pages",
        [records(PAIRS[0], day_number)["candle_pages"] for day_number in DAYS],
    )
    plans.merge_candle_pages(spark, market, out)
    assert Table(spark, f"{out}/bars").version() == 1


def test_disk_usage_stays_bounded_across_catch_up_runs(spark, landing, out):
    path = f"{out}/latest_trades/snapshot"
    version_counts = []
    for run in range(2):
        for batch in range(3):
            write_input_file(
                landing,
                "anchor_trades",
                [records(PAIRS[0], 3 * run + batch)["anchor_trades"]],
            )
        streaming.stream_latest_trades(
            spark, landing, out, pace=Pace(files_per_batch=1, clean_up=True)
        )
        version_counts.append(len(VersionedOutput(spark, path).names()))
        for version_dir in Table(spark, path).superseded_editions():
            shutil.rmtree(version_dir)
    assert version_counts == [1, 2] and VersionedOutput(spark, path).names() == [
        "v000006"
    ]
    assert Table(spark, path).read().count() == 6
