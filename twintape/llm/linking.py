"""Cluster documents by set similarity, given buckets in which every similar pair co-occurs at least once.

Candidate pairs are never materialized. Identical sets are deduplicated to one representative. The remaining sets are
compared exactly, in bounded-size tiles that emit only the resulting component merges:

1. Each document is assigned a leader: the best-connected document in any of its buckets. A leader is compared with
   its followers block by block, which merges a cluster of near-duplicates of any size in linear time.
2. If a bucket still spans several components, its blocks with members outside the largest component are compared
   with every block that has members in the bucket.

Afterwards, any two documents in a bucket either share a component or have been compared, so no link is missed.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.llm.arrays import (
    distinct,
    from_binary,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    to_binary,
)
from twintape.llm.text import map_texts
from twintape.operators.graphs import find_connected_components
from twintape.storage.scratch import ScratchTables, broadcast_if_small, materialize

Ragged = tuple[np.ndarray, np.ndarray]

# Target number of elements per block, including a fixed overhead of 1000 elements per document.
BLOCK_ELEMENTS = 1_000_000
_ELEMENTS_PER_DOCUMENT = 1000


def group_similar(
    docs: DataFrame,
    compute_sets: Callable[[pa.Array], Ragged],
    compute_keys: Callable[[np.ndarray, np.ndarray], Ragged],
    assign_buckets: Callable[[DataFrame], DataFrame],
    threshold: float,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Find connected components, linking same-bucket documents with a Jaccard similarity of at least `threshold`.

    Args:
        compute_sets: returns the sorted set of 64-bit hashes for each text.
        compute_keys: returns the hash keys used to bucket each set.
        assign_buckets: maps rows of `doc_id`, `size` and `key` to rows of `doc_id`, `size` and `bucket`.

    Returns:
        One row per input row, with `doc_id`, its set's `size`, and `component_id`: the lowest id in its component.
        Rows with an empty set or a null id are never linked. Rows that share an id are treated as one document
        with the union of their links.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")

    def summarize(texts: pa.Array) -> pa.Array:
        elements, offsets = compute_sets(texts)
        keys, key_offsets = compute_keys(elements, offsets)
        digests = np.column_stack(
            [row_sums(elements, offsets), row_sums(mix64(elements), offsets)]
        )
        summary = {
            "size": np.diff(offsets),
            "digest": to_binary(digests.reshape(-1), 2 * np.arange(len(offsets))),
            "keys": pa.ListArray.from_arrays(key_offsets, keys.view(np.int64)),
        }
        return pa.record_batch(summary).to_struct_array()

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    summary = map_texts(summarize, "size bigint, digest binary, keys array<bigint>")
    with ScratchTables() as scratch:
        summaries = scratch.store(
            docs.select("doc_id", summary.alias("summary")).select(
                "doc_id", "summary.*"
            )
        )
        is_linkable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
        by_digest = summaries.filter(is_linkable).groupBy("digest")
        duplicates = by_digest.agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        ).filter("first < last")
        node = F.coalesce(F.when(is_linkable, F.col("first")), "doc_id")
        nodes = summaries.join(scratch.store(duplicates), "digest", "left").withColumn(
            "node", node
        )

        representatives = nodes.filter(is_linkable & (F.col("node") == F.col("doc_id")))
        members = assign_buckets(
            representatives.select("doc_id", "size", F.explode("keys").alias("key"))
        )
        elements = map_texts(lambda texts: to_binary(*compute_sets(texts)), "binary")
        components = _link_buckets(
            members, docs, elements, Fraction(str(threshold)), block_elements, scratch
        )
        component_id = F.coalesce("root", "node").alias("component_id")
        return materialize(
            nodes.join(components, "node", "left").select(
                "doc_id", "size", component_id
            )
        )


def _link_buckets(
    members: DataFrame,
    docs: DataFrame,
    elements: Column,
    threshold: Fraction,
    block_elements: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return each linked `node` with its component's `root`.

    Aggregates are materialized so that Spark can split skewed joins.
    """

    def find_merges(assignments: DataFrame) -> DataFrame:
        tiles = (
            assignments.join(sets, "doc_id")
            .select("tile", "root", "elements")
            .groupBy("tile")
        )
        return tiles.applyInArrow(
            lambda tile: _find_tile_merges(tile, threshold), "node bigint, root bigint"
        )

    bucket_sizes = scratch.store(
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    members = scratch.store(members.join(bucket_sizes, "bucket"))
    followers = _assign_blocks(
        scratch.store(_assign_leaders(members, scratch)),
        F.col("leader"),
        block_elements,
        scratch,
    )
    candidates = docs.join(
        broadcast_if_small(followers.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    sets = scratch.store(candidates.select("doc_id", elements.alias("elements")))

    assignments = followers.select(
        F.explode(F.array("doc_id", "leader")).alias("doc_id"),
        F.col("block").alias("tile"),
    )
    components = scratch.store(
        find_connected_components(
            find_merges(assignments.distinct().withColumn("root", F.col("doc_id")))
        )
    )

    labeled = followers.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled = labeled.join(components.toDF("leader", "leader_root"), "leader", "left")
    root = F.coalesce("root", "doc_id")
    group_key = F.xxhash64("leader", root == F.coalesce("leader_root", "leader"))
    labeled = labeled.select(
        "doc_id", "block", root.alias("root"), group_key.alias("family")
    )
    members = scratch.store(members.join(labeled, "doc_id"))
    is_unresolved = (F.min("root") < F.max("root")) & (F.min("block") < F.max("block"))
    unresolved_buckets = scratch.store(
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    if unresolved_buckets.isEmpty():
        return components
    assignments = _assign_remaining_tiles(
        members.join(unresolved_buckets, "bucket", "left_semi"), block_elements, scratch
    )
    return scratch.store(
        find_connected_components(components.union(find_merges(assignments)))
    )


def _assign_leaders(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each document with its `leader`, the highest-scoring document in any of its buckets.

    The score is the total size of a document's buckets, which peaks at the center of a near-duplicate cluster.
    """
    scores = members.groupBy("doc_id").agg(F.sum("crowd").alias("reach"))
    by_bucket = members.join(scores, "doc_id").groupBy("bucket")
    bucket_leaders = scratch.store(
        by_bucket.agg(F.max(F.struct("reach", "doc_id")).alias("best"))
    )
    leader = F.max("best")["doc_id"].alias("leader")
    return (
        members.join(bucket_leaders, "bucket")
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), leader)
    )


def _assign_blocks(
    documents: DataFrame, group_key: Column, block_elements: int, scratch: ScratchTables
) -> DataFrame:
    """Materialize the documents with a `block` column, salting `group_key` in proportion to each group's size."""
    keyed = documents.withColumn("family", group_key)
    num_blocks = F.ceil(F.sum(F.col("size") + _ELEMENTS_PER_DOCUMENT) / block_elements)
    block_counts = scratch.store(
        keyed.groupBy("family").agg(num_blocks.alias("blocks")).filter("blocks > 1")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return scratch.store(
        keyed.join(block_counts, "family", "left").select(
            *documents.columns, block.alias("block")
        )
    )


def _assign_remaining_tiles(
    members: DataFrame, block_elements: int, scratch: ScratchTables
) -> DataFrame:
    """Return each document's `root` and the tiles (block pairs) where it shares a bucket with another component.

    Followers outside their leader's component get separate blocks here. The blocks of a bucket's largest
    component are therefore compared only with those few blocks, and never with each other.
    """
    documents = members.groupBy("doc_id", "root", "family").agg(
        F.max("size").alias("size")
    )
    blocks = _assign_blocks(
        scratch.store(documents), F.col("family"), block_elements, scratch
    )
    block_members = scratch.store(
        members.select("bucket", "doc_id").join(
            blocks.select("doc_id", "root", "block"), "doc_id"
        )
    )

    only_root = F.when(F.min("root") == F.max("root"), F.min("root")).alias("only_root")
    bucket_blocks = scratch.store(
        block_members.groupBy("bucket", "block").agg(
            only_root, F.count("*").alias("size")
        )
    )
    component_sizes = (
        bucket_blocks.filter("only_root IS NOT NULL")
        .groupBy("bucket", "only_root")
        .agg(F.sum("size").alias("size"))
    )
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "only_root"))["only_root"].alias("only_root")
    )
    other_blocks = bucket_blocks.join(
        scratch.store(largest_components), ["bucket", "only_root"], "left_anti"
    )
    other_blocks = scratch.store(
        other_blocks.select(
            "bucket", F.col("block").alias("other"), F.col("only_root").alias("theirs")
        )
    )

    block_pairs = bucket_blocks.join(other_blocks, "bucket").filter(
        "only_root <> theirs OR only_root IS NULL OR theirs IS NULL"
    )
    tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
        "tile"
    )
    tile_blocks = block_pairs.select(
        "bucket", tile, F.explode(F.array("block", "other")).alias("block")
    ).distinct()
    return (
        block_members.join(tile_blocks, ["bucket", "block"])
        .select("doc_id", "root", "tile")
        .distinct()
    )


def _find_tile_merges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a tile's sets using an inverted index, and map each merged root to its new, lower root."""
    elements, offsets = from_binary(tile["elements"], np.uint64)
    sizes = np.diff(offsets)
    roots = tile["root"].to_numpy()
    row_indices, codes = _differences_from_majority(elements, offsets)
    diff_counts = np.bincount(row_indices, minlength=len(sizes))
    posting_sizes = np.bincount(codes)
    postings = row_indices[np.argsort(codes)]
    posting_offsets = sizes_to_offsets(posting_sizes)
    codes_by_row = np.split(
        codes[np.argsort(row_indices, kind="stable")],
        sizes_to_offsets(diff_counts)[1:-1],
    )
    cutoff = threshold.limit_denominator(1 << 20)

    new_roots = roots.copy()
    for row in np.argsort(diff_counts):
        row_codes = codes_by_row[row]
        overlaps = np.bincount(
            postings[
                concat_ranges(posting_offsets[row_codes], posting_sizes[row_codes])
            ],
            minlength=len(sizes),
        )
        sym_diff = diff_counts[row] + diff_counts - 2 * overlaps
        total = sizes[row] + sizes
        linked_roots = new_roots[
            (total - sym_diff) * cutoff.denominator
            >= (total + sym_diff) * cutoff.numerator
        ]
        if linked_roots.min() < linked_roots.max():
            new_roots[np.isin(new_roots, linked_roots)] = linked_roots.min()
            if new_roots.min() == new_roots.max():
                break
    changed = new_roots != roots
    return pa.table({"node": roots[changed], "root": new_roots[changed]})


def _differences_from_majority(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority set, as arrays of row indices and element codes.

    The majority set holds the elements found in more than half of the sets. This encoding preserves the symmetric
    difference of any two sets, while keeping the elements that near-duplicates share out of the index.
    """
    row_indices = offsets_to_row_indices(offsets)
    codes = distinct(elements)[1]
    is_common = 2 * np.bincount(codes) > len(offsets) - 1
    common_mask = is_common[codes]
    is_missing = np.ones((len(offsets) - 1, is_common.sum()), bool)
    is_missing[
        row_indices[common_mask], (np.cumsum(is_common) - 1)[codes[common_mask]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(row_indices[~common_mask], missing_rows), np.append(
        codes[~common_mask], np.flatnonzero(is_common)[missing_cols]
    )
