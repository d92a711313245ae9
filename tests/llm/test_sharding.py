"""Tests that shards are balanced by weight and that changes to the shard tree cause minimal data movement."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from twintape.llm import queries
from twintape.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

NUM_KEYS = 100_000


def collect_shard_assignments(spark, *trees):
    shard_cols = (
        shard_for_key(tree, "id").alias(f"tree{index}")
        for index, tree in enumerate(trees)
    )
    return spark.range(NUM_KEYS).select(*shard_cols).toPandas().to_numpy().T


@pytest.mark.parametrize("count", [1, 4, 16, 40, 48])
def test_adding_shard_keeps_balance_and_moves_rows_only_to_new_shard(spark, count):
    before, after = collect_shard_assignments(
        spark, build_uniform_tree(count), build_uniform_tree(count + 1)
    )
    assert set(after[before != after]) == {count}
    assert np.bincount(after) == pytest.approx(
        [NUM_KEYS / (count + 1)] * (count + 1), rel=0.1
    )


def test_row_counts_are_proportional_to_shard_weights(spark):
    tree = [
        Shard(0, "east", "a", 1),
        Shard(1, "east", "a", 2),
        Shard(2, "east", "b", 3),
        Shard(3, "west", "a", 4),
    ]
    [shards] = collect_shard_assignments(
        spark, [*tree, Shard(4, "west", "a", 9, in_service=False)]
    )
    assert np.bincount(shards) / NUM_KEYS == pytest.approx(
        [0.1, 0.2, 0.3, 0.4], abs=0.01
    )


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    tree = build_uniform_tree(48)
    shifted_weight_tree = [
        replace(tree[0], weight=0.5),
        replace(tree[1], weight=1.5),
        *tree[2:],
    ]
    increased_weight_tree = [replace(tree[0], weight=3), *tree[1:]]
    before, after_shift, after_increase = collect_shard_assignments(
        spark, tree, shifted_weight_tree, increased_weight_tree
    )
    moved = before != after_shift
    assert moved.any() and max(*before[moved], *after_shift[moved]) < 4
    assert after_increase[before != after_increase].max() < 16


def test_assigns_contiguous_slots_to_sample_documents(spark, small):
    assignments = queries.shard_assignments(spark, small).toPandas()
    texts = load_sample_texts(small)
    expected = {
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert (
        set(
            zip(
                assignments.doc_id,
                assignments["size"],
                assignments.text_crc32,
                strict=True,
            )
        )
        == expected
    )
    assert set(assignments.shard) == set(range(40)) and set(
        assignments.grown_shard[assignments.grown_shard != assignments.shard]
    ) == {40}
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_assigns_unique_slots_to_edge_case_rows_regardless_of_partitioning():
    docs = add_conflicting_columns(
        make_df(make_edge_case_rows(), DOCUMENTS_SCHEMA),
        "slot",
        "slice",
        "number",
        "draw",
    )
    baseline_df, repartitioned_df = (
        assign_shards(df, build_uniform_tree(2)) for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)
    assert len(set(collect_sorted_rows(baseline_df, "shard", "slot"))) == len(
        make_edge_case_rows()
    )
    assert assign_shards(make_documents_df([]), build_uniform_tree(2)).collect() == []


def test_write_shards_preserves_all_rows(spark, out):
    docs = make_df(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    tree = build_uniform_tree(3)
    written_df = spark.read.parquet(write_shards(docs, tree, out))
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        docs.withColumn("shard", shard_for_key(tree))
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "a", 0)], [Shard(0, "a", "a"), Shard(0, "b", "b")]]
)
def test_rejects_invalid_trees(tree):
    with pytest.raises(ValueError):
        shard_for_key(tree)
