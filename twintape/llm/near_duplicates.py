"""Near-duplicate detection on word shingles, with fast similarity sketches.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). In each round every shingle is
hashed into one of t bins, and a bin keeps the minimum value from the earliest round that hit it. After t random
rounds, each further round targets one fixed bin, which guarantees that every coordinate is filled. Two sketches match
in a coordinate with probability equal to their sets' Jaccard similarity, with Chernoff-style concentration, at a cost
of O(n + t log t) hashes per set.

LSH banding of the sketches generates candidates, and every link is verified on the full sets of 64-bit shingle hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.llm.arrays import (
    combine_hashes,
    concat_ranges,
    offsets_to_row_indices,
    sorted_unique_per_row,
)
from twintape.llm.linking import BLOCK_ELEMENTS, Ragged, group_similar
from twintape.llm.text import split_on_whitespace
from twintape.storage.scratch import broadcast_if_small, materialize

_EMPTY = np.iinfo(np.uint64).max
_ROUND_BITS = 14


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 192,
    miss_rate: float = 1e-6,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least `threshold`. A component's id
    is its lowest `doc_id`, and `kept` is true for rows with that id. LSH banding misses a pair exactly at the
    threshold with a probability of at most about `miss_rate`, and more similar pairs far less often.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words has one
    shingle containing all of them; a text with no words is never linked. Rows with the same id share a component.
    A row with a null id is never linked, has a null component, and is kept.
    """
    if shingle_words < 1 or not 0 < 2 * sketch_size < 1 << _ROUND_BITS:
        raise ValueError(
            f"shingle_words must be positive, and sketch_size from 1 to {(1 << _ROUND_BITS - 1) - 1}"
        )
    band_width = choose_band_width(threshold, sketch_size, miss_rate)
    components = group_similar(
        docs,
        lambda texts: hash_shingles(texts, shingle_words),
        lambda shingles, offsets: _band_keys(
            compute_sketches(shingles, offsets, sketch_size), band_width
        ),
        lambda keys: keys.withColumnRenamed("key", "bucket"),
        threshold,
        block_elements,
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return components.withColumnRenamed("size", "n_shingles").withColumn(
        "kept", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the original rows that `find_near_duplicates` marks as kept, deduplicated by id and text."""
    components = find_near_duplicates(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    status_by_id = components.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("copies")
    )
    duplicate_ids = materialize(
        status_by_id.filter("doc_id IS NOT NULL AND (NOT kept OR copies > 1)")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"])).to(
        docs.schema.toNullable()
    )


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles."""
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    shingles = padded
    for shift in range(1, width):
        shingles = combine_hashes(shingles[:-1], padded[shift:])
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    return sorted_unique_per_row(
        shingles[concat_ranges(starts, sizes)], np.append(0, np.cumsum(sizes))
    )


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a sketch of `size` coordinates per set of hashes. Later rounds skip sets whose sketch is full."""
    sketches = np.full((len(offsets) - 1, size), _EMPTY)
    is_active = np.diff(offsets) > 0
    row_indices = offsets_to_row_indices(offsets)
    for round_idx in range(2 * size):
        if len(elements) == 0:
            break
        hashes = combine_hashes(elements, round_idx)
        bins = (
            ((hashes & 0xFFFFFFFF) * np.uint64(size) >> 32).view(np.int64)
            if round_idx < size
            else round_idx - size
        )
        values = hashes >> _ROUND_BITS | np.uint64(round_idx << 64 - _ROUND_BITS)
        np.minimum.at(sketches.reshape(-1), row_indices * size + bins, values)
        is_active[is_active] = sketches[is_active].max(axis=1) == _EMPTY
        remaining = is_active[row_indices]
        elements = elements[remaining]
        row_indices = row_indices[remaining]
    return sketches


def choose_band_width(threshold: float, sketch_size: int, miss_rate: float) -> int:
    """Return the largest LSH band width that meets `miss_rate` at the threshold, to minimize false positives."""
    for width in range(sketch_size, 0, -1):
        if (1 - threshold**width) ** (sketch_size // width) <= miss_rate:
            return width
    raise ValueError(
        f"a sketch of {sketch_size} is too small to find pairs with a similarity of {threshold}"
    )


def _band_keys(sketches: np.ndarray, width: int) -> Ragged:
    num_sketches = len(sketches)
    num_bands = sketches.shape[1] // width
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (num_sketches, 1))
    for offset in range(width):
        keys = combine_hashes(keys, sketches[:, offset : num_bands * width : width])
    return keys.reshape(-1), num_bands * np.arange(num_sketches + 1)
