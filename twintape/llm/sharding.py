"""Assign documents to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the document id, divided by the
child's weight, and the lowest score is selected (the straw buckets of Weil et al., "CRUSH", 2006). A child's score
is independent of its siblings, so changing a weight only moves rows into or out of the subtrees that contain it.

A shard can be reserved before it is in service. A row that maps to a reserved shard is retried: a new score is
added to that region's total, while the other regions' scores are unchanged. Putting a reserved shard into service
therefore only moves rows into that shard, as does adding a region whose other shards are reserved.
"""

import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.functions.columns import as_column
from twintape.llm.arrays import combine_hashes, hash_to_uniform
from twintape.operators.ranking import add_row_numbers
from twintape.storage.editions import VersionedOutput


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Receives rows in proportion to its weight, or none while it is reserved."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def build_uniform_tree(
    num_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equally weighted shards 0 to `num_shards - 1`, filling racks and regions in order.

    The last region is padded to full size with reserved shards.
    """
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            i,
            f"region-{i // shards_per_region}",
            f"rack-{i // shards_per_rack}",
            in_service=i < num_shards,
        )
        for i in range(-(-num_shards // shards_per_region) * shards_per_region)
    ]


def shard_for_key(tree: Sequence[Shard], key: Column | str = "doc_id") -> Column:
    """Return each key's shard number, determined only by the key and the tree. Null keys are also assigned a shard."""
    if not any(shard.in_service for shard in tree) or any(
        shard.weight <= 0 for shard in tree
    ):
        raise ValueError(
            "the tree needs a shard in service, and every weight must be positive"
        )
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must differ")

    @F.arrow_udf("int")
    def shard_udf(keys: pa.Array) -> pa.Array:
        return pa.array(_map_keys_to_shards(keys.to_numpy().view(np.uint64), tree))

    # Cast to string so that a key maps to the same shard regardless of its integer type.
    return shard_udf(F.xxhash64(as_column(key).cast("string")))


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row number within the shard, ordered by the hash of `doc_id`.

    Rows with duplicate or null ids share a shard and get consecutive slots. A shard need not fit in a single task.
    """
    df = docs.drop("shard", "slot")
    keyed_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(tree).alias("shard"),
        F.xxhash64("doc_id").alias("draw"),
    )
    numbered_df = add_row_numbers(keyed_df, ["shard"], ["draw"], "number")
    return numbered_df.select("row.*", "shard", (F.col("number") - 1).alias("slot"))


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> str:
    """Publish the documents as Parquet partitioned by shard, and return the new version's directory."""
    output = VersionedOutput(docs.sparkSession, path)
    with output.publish() as staging:
        sharded_df = docs.withColumn("shard", shard_for_key(tree)).hint(
            "rebalance", "shard"
        )
        sharded_df.write.mode("append").partitionBy("shard").parquet(staging.path)
    return output.current()


def _map_keys_to_shards(keys: np.ndarray, tree: Sequence[Shard]) -> np.ndarray:
    regions = _group_by_level(tree, "region")
    scores = np.array(
        [
            _rendezvous_scores(combine_hashes(keys, 0), name, shards)
            for name, shards in regions.items()
        ]
    )
    attempts = np.zeros(scores.shape, np.int32)
    shard_ids = np.full(len(keys), -1, np.int32)
    while len(unassigned := np.flatnonzero(shard_ids < 0)):
        selected_regions = scores[:, unassigned].argmin(axis=0)
        for region, (name, shards) in enumerate(regions.items()):
            rows = unassigned[selected_regions == region]
            shard_ids[rows] = _descend_subtree(
                _salt_keys(combine_hashes(keys[rows], attempts[region, rows]), name),
                shards,
            )
            attempts[region, rows] += 1
            scores[region, rows] += _rendezvous_scores(
                combine_hashes(keys[rows], attempts[region, rows]), name, shards
            )
    return shard_ids


def _descend_subtree(
    keys: np.ndarray,
    shards: Sequence[Shard],
    levels: tuple[str, ...] = ("rack", "number"),
) -> np.ndarray:
    """Return each key's shard number within a subtree, or -1 if the selected shard is reserved."""
    if not levels:
        return np.full(len(keys), shards[0].number if shards[0].in_service else -1)
    children = _group_by_level(shards, levels[0])
    selected_children = np.argmin(
        [_rendezvous_scores(keys, name, members) for name, members in children.items()],
        axis=0,
    )
    shard_ids = np.empty(len(keys), np.int32)
    for child, (name, members) in enumerate(children.items()):
        if len(rows := np.flatnonzero(selected_children == child)):
            shard_ids[rows] = _descend_subtree(
                _salt_keys(keys[rows], name), members, levels[1:]
            )
    return shard_ids


def _group_by_level(shards: Sequence[Shard], level: str) -> dict[str, list[Shard]]:
    children = defaultdict(list)
    for shard in shards:
        children[str(getattr(shard, level))].append(shard)
    return children


def _salt_keys(keys: np.ndarray, name: str) -> np.ndarray:
    return combine_hashes(keys, zlib.crc32(name.encode()))


def _rendezvous_scores(
    keys: np.ndarray, name: str, shards: Sequence[Shard]
) -> np.ndarray:
    return -np.log(hash_to_uniform(_salt_keys(keys, name))) / sum(
        shard.weight for shard in shards
    )
