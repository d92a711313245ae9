"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from twintape import streaming
from twintape.storage.editions import VersionedOutput
from twintape.streaming.runner import Pace

from tests.support import (
    assert_same_rows,
    make_timestamp,
    day,
    epoch_ms,
    run_reference_sql,
    write_input_file,
    make_page_row,
    collect_sorted_rows,
)

TRADE_TABLES = ["anchor_trades", "target_trades"]

# Maps each job to its input tables and the last table it writes in a micro-batch.
JOBS = {
    "stream_candle_ingest": (["candle_pages"], "bars"),
    "stream_trade_ingest": (["trade_pages"], "trades"),
    "stream_session_candles": (["anchor_bars"], "candles"),
    "stream_repaired_candles": (["anchor_bars", "target_bars"], "candles"),
    "stream_latest_trades": (TRADE_TABLES, "snapshot"),
    "stream_trade_candles": (TRADE_TABLES, "candles"),
    "stream_venue_deviation": (TRADE_TABLES, "minutes"),
    "stream_trading_bursts": (TRADE_TABLES, "bursts"),
}


def make_anchor_trade_row(trade_id, ts):
    return trade_id, "AB", 1.0, 1.0, 1.0, epoch_ms(ts), True, True


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_with_out_of_order_duplicates_and_mid_batch_failure(
    spark, tiny, landing, out, stop_before, name
):
    job, (input_tables, last_output_table) = getattr(streaming, name), JOBS[name]
    for table in input_tables:
        rows = pq.read_table(f"{tiny}/{table}.parquet")
        first, second, third, duplicates = np.array_split(
            np.random.default_rng(9).permutation(len(rows)), 4
        )
        for row_indices in ([*first, *duplicates], second, [*third, *duplicates]):
            write_input_file(landing, table, rows.take(row_indices))

    single_file_trigger = Pace(files_per_batch=1)
    stop_before(f"/{last_output_table}/v000002")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job(spark, landing, out, pace=single_file_trigger)
    assert_same_rows(
        job(spark, landing, out, pace=single_file_trigger),
        run_reference_sql(name, tiny),
    )


def test_late_trade_merges_two_bursts(spark, landing, out):
    write_input_file(landing, "target_trades", [])
    write_input_file(
        landing,
        "anchor_trades",
        [
            make_anchor_trade_row(1, make_timestamp(1, 23.5)),
            make_anchor_trade_row(3, make_timestamp(2, 0.5)),
        ],
    )
    assert streaming.stream_trading_bursts(spark, landing, out).count() == 2

    after_gap_ts = make_timestamp(2, 1, milliseconds=1)
    write_input_file(
        landing,
        "anchor_trades",
        [
            make_anchor_trade_row(2, make_timestamp(2)),
            make_anchor_trade_row(4, after_gap_ts),
        ],
    )
    assert collect_sorted_rows(
        streaming.stream_trading_bursts(spark, landing, out),
        "first_ts",
        "last_ts",
        "trades",
    ) == [
        (make_timestamp(1, 23.5), make_timestamp(2, 0.5), 3),
        (after_gap_ts, after_gap_ts, 1),
    ]


def test_newer_bar_revision_lowers_high_and_stale_revision_is_ignored(
    spark, landing, out
):
    highs = []
    for bar_id, (page_no, high) in enumerate([(1, 9.0), (2, 5.0), (0, 7.0)]):
        write_input_file(
            landing,
            "anchor_bars",
            [
                (
                    bar_id,
                    "A/B",
                    page_no,
                    epoch_ms(make_timestamp(1, 16)),
                    1.0,
                    high,
                    1.0,
                    1.0,
                    1.0,
                )
            ],
        )
        highs += collect_sorted_rows(
            streaming.stream_session_candles(spark, landing, out),
            "day",
            "high",
            "volume",
        )
    assert highs == [(day(1), 9.0, 1.0), (day(1), 5.0, 1.0), (day(1), 5.0, 1.0)]


def test_trade_with_corrected_timestamp_moves_to_new_day(spark, landing, out):
    for page_no, ts in enumerate([make_timestamp(1), make_timestamp(5)]):
        write_input_file(
            landing,
            "trade_pages",
            [
                make_page_row(
                    page_no, "anchor", "AB", page_no, [{"id": 1, "time": epoch_ms(ts)}]
                )
            ],
        )
        assert collect_sorted_rows(
            streaming.stream_trade_ingest(spark, landing, out), "trade_id", "ts"
        ) == [(1, ts)]


def test_stream_starts_without_input_files(spark, landing, out):
    assert streaming.stream_trade_candles(spark, landing, out).isEmpty()
    write_input_file(
        landing, "anchor_trades", [make_anchor_trade_row(1, make_timestamp(1))]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            streaming.stream_trade_candles(spark, landing, out), "bar_start", "trades"
        ) == [(make_timestamp(1), 1)]


def test_ingests_new_file_with_old_modification_time(spark, landing, out):
    write_input_file(
        landing, "anchor_trades", [make_anchor_trade_row(1, make_timestamp(1))]
    )
    streaming.stream_latest_trades(spark, landing, out)
    os.utime(
        write_input_file(
            landing, "anchor_trades", [make_anchor_trade_row(2, make_timestamp(1))]
        ),
        (0, 0),
    )
    assert collect_sorted_rows(
        streaming.stream_latest_trades(spark, landing, out), "trade_id"
    ) == [(1,), (2,)]


def test_polling_stream_ingests_files_until_stopped(spark, landing, out):
    snapshots = VersionedOutput(spark, f"{out}/latest_trades/snapshot")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_latest_trades,
            spark,
            landing,
            out,
            pace=Pace(poll_seconds=1),
        )
        deadline = time.monotonic() + 120
        for trade_id in (1, 2):
            write_input_file(
                landing,
                "anchor_trades",
                [make_anchor_trade_row(trade_id, make_timestamp(1))],
            )
            while (
                snapshots.latest_number() < trade_id
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert collect_sorted_rows(future.result(), "trade_id") == [(1,), (2,)]
