"""Tests for stored tables: merges, idempotency and failure recovery."""

import pytest
from pyspark.sql import functions as F

from twintape import plans
from twintape.plans.stored_bars import get_or_create_bar_table
from twintape.settings import Rules
from twintape.storage.table import Table, by_month

from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    make_timestamp,
    day,
    epoch_ms,
    run_reference_sql,
    iso,
    write_input_file,
    make_page_row,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


def test_interrupted_candle_merge_leaves_table_readable(spark, tiny, out, stop_before):
    stop_before("bars/v000002")
    with pytest.raises(SimulatedFailure):
        plans.merge_candle_pages(spark, tiny, out)
    unmerged_df = Table(spark, f"{out}/bars").read()
    assert_same_rows(
        unmerged_df.drop("change", "merge_no"), run_reference_sql("archived_bars", tiny)
    )
    assert set(collect_sorted_rows(unmerged_df, "change", "merge_no")) == {
        ("inserted", 0)
    }

    merged_df = plans.merge_candle_pages(spark, tiny, out)
    assert_same_rows(merged_df, run_reference_sql("merge_candle_pages", tiny))
    stored_df = Table(spark, f"{out}/bars").read()
    rerun_df = plans.merge_candle_pages(spark, tiny, out)
    assert_same_rows(
        rerun_df.filter("change = 'kept'").drop("change"), merged_df.drop("change")
    )
    assert_same_rows(Table(spark, f"{out}/bars").read(), stored_df)


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_merge_shuffles_stored_history_only_when_keys_exceed_broadcast_limit(
    spark, landing, out, monkeypatch, can_broadcast
):
    write_input_file(
        landing,
        "anchor_bars",
        [
            (n, "A/X", 0, epoch_ms(make_timestamp(1, minutes=n)), *[n**0.5] * 5)
            for n in range(20_000)
        ],
    )
    write_input_file(landing, "target_bars", [])
    get_or_create_bar_table(spark, landing, f"{out}/bars", Rules(), by_month("ts"))
    polled_bars = [
        [epoch_ms(make_timestamp(1, minutes=n)), *[value] * 5]
        for n, value in ((1, 1), (1.5, 7), (4, None))
    ]
    write_input_file(
        landing, "candle_pages", [make_page_row(1, "anchor", "A/X", 0, polled_bars)]
    )
    if not can_broadcast:
        monkeypatch.setattr("twintape.storage.scratch._MAX_BROADCAST_KEYS", 0)

    def merge_and_verify():
        assert_same_rows(
            plans.merge_candle_pages(spark, landing, out),
            run_reference_sql("merge_candle_pages", landing),
        )

    assert (measure_shuffle_bytes(spark, merge_and_verify) < 20_000) == can_broadcast


def test_replace_does_not_spill_unchanged_rows(spark, out):
    def get_spilled_bytes():
        spark_context = spark._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        status_tracker = spark.sparkContext.statusTracker()
        stage_ids = status_tracker.getJobInfo(
            max(status_tracker.getJobIdsForGroup())
        ).stageIds
        return (
            spark_context.statusStore()
            .lastStageAttempt(max(stage_ids))
            .diskBytesSpilled()
        )

    df = spark.range(20_000).withColumn(
        "day", F.date_add(F.lit(day(1)), (F.col("id") % 90).cast("int"))
    )
    table = Table(spark, out, by_month("day"))
    updates_df = df.filter("id IN (0, 40, 80)")
    table.overwrite(df.withColumn("is_revised", F.lit(False)))
    # Simulate memory pressure by forcing any sort of more than 1000 rows to spill.
    executor_conf = spark._jsc.sc().env().conf()
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    executor_conf.set(spill_threshold_key, "1000")
    try:
        table.replace(updates_df, updates_df.withColumn("is_revised", F.lit(True)))
    finally:
        executor_conf.remove(spill_threshold_key)
    assert get_spilled_bytes() == 0
    assert_same_rows(
        table.read(), df.withColumn("is_revised", F.expr("id IN (0, 40, 80)"))
    )


def test_trade_merge_keeps_existing_row_on_conflict(spark, landing, out):
    write_input_file(
        landing,
        "anchor_trades",
        [(5, "AB", 1.0, 1.0, 1.0, epoch_ms(make_timestamp(5)), True, True)] * 2,
    )
    write_input_file(landing, "target_trades", [])
    snapshot = [
        {"id": 5, "time": epoch_ms(make_timestamp(9))},
        {"id": 1, "time": epoch_ms(make_timestamp(1))},
    ]
    write_input_file(
        landing,
        "trade_pages",
        [
            make_page_row(1, "anchor", "AB", 0, snapshot),
            make_page_row(2, "anchor", "CD", 0, snapshot),
        ],
    )
    assert collect_sorted_rows(plans.merge_trade_pages(spark, landing, out)) == [
        ("anchor", "AB", 1, 1, 1, 2, 5, make_timestamp(5)),
        ("anchor", "CD", 0, 2, 0, 2, 5, make_timestamp(9)),
    ]
    assert (
        collect_sorted_rows(
            plans.merge_trade_pages(spark, landing, out), "inserted", "trades_after"
        )
        == [(0, 2)] * 2
    )


def test_refresh_recovers_from_failure_after_bar_merge(spark, tiny, out, stop_before):
    stop_before("repaired/v000002")
    with pytest.raises(SimulatedFailure):
        plans.incremental_repair_refresh(spark, tiny, out)
    assert_same_rows(
        plans.incremental_repair_refresh(spark, tiny, out),
        run_reference_sql("incremental_repair_refresh", tiny),
    )


def test_refresh_is_incremental_and_does_not_rewrite_unaffected_pairs(
    spark, tmp_path, landing, out
):
    rules = Rules(min_history=2, trim=0)
    archived_keys = list(enumerate([("A", 1), ("B", 1), ("B", 2), ("B", 3)]))
    write_input_file(
        landing,
        "anchor_bars",
        [
            (n, f"{base}/X", 0, epoch_ms(make_timestamp(d, 16)), *[1.0] * 5)
            for n, (base, d) in archived_keys
        ],
    )
    write_input_file(
        landing,
        "target_bars",
        [
            (n, f"{base}-X", 0, iso(make_timestamp(d, 16)), *["1"] * 5)
            for n, (base, d) in archived_keys
        ],
    )

    def run_refresh(input_dir, day_number):
        anchor_bars, target_bars = (
            [[format_ts(make_timestamp(day_number, 16)), 1, 1, 1, 1, 1]]
            for format_ts in (epoch_ms, iso)
        )
        write_input_file(
            input_dir,
            "candle_pages",
            [
                make_page_row(1, "anchor", "A/X", 0, anchor_bars),
                make_page_row(2, "target", "A-X", 0, target_bars),
            ],
        )
        return plans.incremental_repair_refresh(spark, input_dir, out, rules=rules)

    unchanged_rows = [("BX", day(day_number), False) for day_number in (1, 2, 3)]
    assert (
        collect_sorted_rows(run_refresh(landing, 2), "key_name", "day", "refreshed")
        == unchanged_rows
    )
    refreshed_df = run_refresh(str(tmp_path / "only_new_pages"), 3)
    assert (
        collect_sorted_rows(refreshed_df, "key_name", "day", "refreshed")
        == [("AX", day(n), True) for n in (1, 2, 3)] + unchanged_rows
    )
    assert any("repaired/v000001" in file for file in refreshed_df.inputFiles())


def test_refresh_shuffles_unrepairable_pair_no_more_than_merge(spark, landing, out):
    archived_keys = [("A", 1), *(("ALONE", bar_id) for bar_id in range(1, 8_000))]
    write_input_file(
        landing,
        "anchor_bars",
        [(1, "A/X", 0, epoch_ms(make_timestamp(1, 16)), *[1.0] * 5)],
    )
    write_input_file(
        landing,
        "target_bars",
        [
            (n, f"{base}-X", 0, iso(make_timestamp(1, 15 + n)), *[str(n**0.5)] * 5)
            for base, n in archived_keys
        ],
    )
    revised_bars = [[iso(make_timestamp(1, 16)), *["2"] * 5]]
    write_input_file(
        landing,
        "candle_pages",
        [
            make_page_row(1, "target", "A-X", 0, revised_bars),
            make_page_row(2, "target", "ALONE-X", 0, revised_bars),
        ],
    )

    def refresh_and_verify():
        repaired_df = plans.incremental_repair_refresh(
            spark, landing, out, rules=Rules(min_history=0, trim=0)
        )
        assert collect_sorted_rows(
            repaired_df, "key_name", "day", "close_target", "refreshed"
        ) == [("AX", day(1), 2.0, True)]

    merge_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: plans.merge_candle_pages(spark, landing)
    )
    assert measure_shuffle_bytes(spark, refresh_and_verify) < 1.2 * merge_shuffle_bytes
