"""Tests for versioned outputs, partitioned tables and scratch storage."""

from pathlib import Path

import pytest

from twintape.operators.ranking import get_latest_records
from twintape.session import setting
from twintape.storage.editions import VersionedOutput
from twintape.storage.scratch import ScratchTables, materialize, get_shared_folder
from twintape.storage.table import Table, by_day, by_hash

from tests.support import (
    SimulatedFailure,
    day,
    make_df,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


def make_entries_df(*rows):
    return make_df(
        [(key, day(day_number), version) for key, day_number, version in rows],
        "key string, day date, version int",
    )


def highest_version(pool):
    return get_latest_records(pool, ["key"], ["version"])


def contents(table):
    return [
        (key, row_date.day, version)
        for key, row_date, version in collect_sorted_rows(table.read())
    ]


@pytest.fixture
def table(spark, out):
    table = Table(spark, out, by_day("day"))
    table.overwrite(make_entries_df(("a", 1, 1), ("b", 1, 1), ("c", 2, 1), ("d", 3, 1)))
    return table


def test_failed_write_publishes_nothing_and_preserves_unrelated_files(spark, out):
    Path(out).mkdir()
    Path(out, "notes.txt").write_text("kept")
    output = VersionedOutput(spark, out)
    with pytest.raises(SimulatedFailure), output.publish() as staging:
        spark.range(1).write.parquet(f"{staging.path}/half")
        raise SimulatedFailure
    assert not output.exists()
    assert [path.name for path in Path(out).iterdir()] == ["notes.txt"]


def test_second_concurrent_commit_fails(spark, out):
    with pytest.raises(FileExistsError), VersionedOutput(
        spark, out
    ).publish(), VersionedOutput(spark, out).publish():
        pass
    assert VersionedOutput(spark, out).names() == ["v000001"]


def test_reader_finds_current_version_after_older_versions_expire(spark, out):
    reader = VersionedOutput(spark, out)
    for name in ("v000007", "v1000000", "_draft-abandoned"):
        Path(out, name).mkdir(parents=True)
    assert reader.current() == f"{out}/v1000000"


def test_merge_rewrites_only_affected_partitions(table):
    before_df = table.read()
    updates_df = make_entries_df(("a", 1, 0), ("c", 4, 2), ("e", 1, 1))
    table.merge(updates_df, ["key"], highest_version)
    assert contents(table) == [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 4, 2),
        ("d", 3, 1),
        ("e", 1, 1),
    ]
    [shared_file] = set(before_df.inputFiles()) & set(table.read().inputFiles())
    assert str(day(3)) in shared_file
    assert before_df.count() == 4


def test_replace_does_not_shuffle_unchanged_rows_in_partition(spark, table):
    table.append(make_entries_df(*((f"k{n}", 1, n) for n in range(20_000))))
    updates_df = make_entries_df(("a", 1, 2))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: table.replace(updates_df.select("key"), updates_df)
        )
        < 5_000
    )
    assert (
        contents(table)[:2] == [("a", 1, 2), ("b", 1, 1)]
        and table.read().count() == 20_004
    )


def test_repeated_rewrites_keep_partition_file_count_bounded(table, monkeypatch):
    monkeypatch.setattr("twintape.storage.table._MAX_ADDITIONS", 2)
    for key in "efg":
        inserts_df = make_entries_df((key, 1, 1))
        table.replace(inserts_df.select("key", "day"), inserts_df)
    assert [key for key, *_ in contents(table)] == list("abcdefg")
    assert len(table.read().inputFiles()) == 3


def test_merge_gives_same_rows_when_keys_exceed_broadcast_limit(table, monkeypatch):
    monkeypatch.setattr("twintape.storage.scratch._MAX_BROADCAST_KEYS", 1)
    table.merge(
        make_entries_df(("a", 1, 0), ("c", 4, 2), ("e", 1, 1)), ["key"], highest_version
    )
    assert contents(table) == [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 4, 2),
        ("d", 3, 1),
        ("e", 1, 1),
    ]
    assert len(table.read().inputFiles()) == 3


def test_insert_new_skips_existing_keys_in_any_partition(table):
    for _ in range(2):
        table.insert_new(make_entries_df(("a", 9, 9), ("e", 1, 1)), ["key"])
    assert contents(table) == [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 2, 1),
        ("d", 3, 1),
        ("e", 1, 1),
    ]


def test_replace_can_delete_all_rows(table):
    table.replace(table.read().select("day"), make_entries_df())
    assert contents(table) == []
    assert table.read().columns == ["key", "day", "version"]


def test_self_overwrite_compacts_appended_files(table):
    table.append(make_entries_df(("e", 1, 1)))
    assert table.superseded_editions() == []
    table.overwrite(table.read())
    assert [key for key, *_ in contents(table)] == list("abcde")
    assert len(table.read().inputFiles()) == 3
    assert table.superseded_editions() == [
        f"{table.path}/v000001",
        f"{table.path}/v000002",
    ]


def test_cleanup_removes_only_unreferenced_versions_from_same_writer(spark, table):
    second_writer = Table(spark, table.path)
    second_writer.overwrite(make_entries_df(("a", 1, 1), ("b", 2, 1)))
    for version in (2, 3):
        second_writer.merge(
            make_entries_df(("a", 1, version)), ["key"], highest_version
        )
    assert len(VersionedOutput(spark, table.path).names()) == 4
    second_writer.clean_up()
    assert VersionedOutput(spark, table.path).names() == [
        "v000001",
        "v000002",
        "v000004",
    ]
    assert contents(table) == [("a", 1, 3), ("b", 2, 1)]


def test_read_prunes_partitions_on_any_subset_of_partition_columns(spark, out):
    table = Table(spark, out, by_hash("key", 1000), by_day("day"))
    table.overwrite(make_entries_df(("a", 1, 1), ("a", 2, 1), ("b", 1, 1), ("c", 1, 1)))
    filter_df = make_entries_df(("a", 1, 0))
    files_per_read = [
        table.read(filter_df.select(*columns)).inputFiles()
        for columns in (["key", "day"], ["key"], ["day"], ["version"])
    ]
    assert [len(files) for files in files_per_read] == [1, 2, 3, 4]


def test_reopened_table_keeps_original_partitioning(spark, table):
    reopened = Table(spark, table.path, by_hash("key", 4))
    reopened.merge(make_entries_df(("a", 1, 2)), ["key"], highest_version)
    assert contents(table) == [("a", 1, 2), ("b", 1, 1), ("c", 2, 1), ("d", 3, 1)]


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_tables_are_dropped_when_superseded_or_on_context_exit(spark):
    with ScratchTables() as scratch:
        first_df = scratch.store(spark.range(3).coalesce(1))
        [first_file] = first_df.inputFiles()
        second_df = scratch.supersede(first_df, first_df, buckets=(1, "id"))
        files = [
            Path(file.removeprefix("file://"))
            for file in (first_file, *second_df.inputFiles())
        ]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and second_df.count() == 3
    assert not any(file.exists() for file in files) and spark.catalog.listTables() == []


def test_config_is_restored_when_overlapping_overrides_exit_out_of_order(spark):
    key = "spark.sql.shuffle.partitions"
    first_override = setting(spark, key, 3)
    second_override = setting(spark, key, 5)
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key) == "8"
