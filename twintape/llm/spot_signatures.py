"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a stopword (the anchor) plus the chain of content words that follows it. Stopwords are frequent in
prose and rare in menus and banners, so the signature set captures a page's main content rather than its boilerplate.

Similar sets must have similar sizes, so sets are partitioned by size and Jaccard similarity is only computed within
a partition and between adjacent partitions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twintape.llm.arrays import (
    combine_hashes,
    from_binary,
    build_hash_index,
    hash_spans,
    probe_hash_index,
    sizes_to_offsets,
    offsets_to_row_indices,
    sorted_unique_per_row,
    to_binary,
)
from twintape.llm.linking import Ragged, group_similar
from twintape.llm.text import (
    split_on_whitespace_and_punctuation,
    map_texts,
    slice_bounds,
    sanitise_text,
)

# Stopwords by language: articles, forms of "to be", and the most frequent prepositions and conjunctions.
COMMON_WORDS = {
    "en": "a an the is are was were be of to in and that for with on it as by at from this",
    "de": "der die das den dem des ein eine ist sind war und in zu von mit auf für im sich nicht",
    "fr": "le la les un une des du de est sont et en que qui dans pour au par sur pas",
    "es": "el la los las un una es son de del y en que a por con para al se su no",
}

# After this many words without a stopword, about one word in four (selected by hash) also becomes an anchor.
_FALLBACK_WORDS = 16


@dataclass(frozen=True)
class SignatureConfig:
    """Configuration for spot signature extraction.

    Attributes:
        anchors: stopwords that start a chain. They are skipped within chains.
        chain_words: number of content words per signature. Chains are truncated at the end of the text.
        distance: stride between the content words of a chain.
    """

    anchors: tuple[str, ...] = tuple(" ".join(COMMON_WORDS.values()).split())
    chain_words: int = 2
    distance: int = 1


def add_fingerprints(
    docs: DataFrame, spotting: SignatureConfig = SignatureConfig()
) -> DataFrame:
    """Add `fingerprint`: the text's distinct signatures as sorted little-endian 64-bit hashes. No shuffle.

    Case, ASCII punctuation and whitespace are ignored. The first word is always an anchor, and long runs without
    stopwords get fallback anchors to cover lists and other languages. A text with no words gets a single signature
    over all its bytes; a null or empty text gets none.
    """
    return docs.withColumn(
        "fingerprint",
        map_texts(
            lambda texts: to_binary(*compute_signatures(texts, spotting)), "binary"
        ),
    )


def compare_texts(
    df: DataFrame,
    other_cols: dict[str, str],
    *,
    floor: float = 0.05,
    spotting: SignatureConfig = SignatureConfig(),
) -> DataFrame:
    """Add `fingerprint` for `text` and compare it with other text columns in the same row. No shuffle.

    For each name and column in `other_cols`, adds `<name>_fingerprint` and `near_<name>`: the Jaccard similarity
    of the two fingerprints, or 0 if it is below `floor`. Two empty fingerprints have a similarity of 1.
    """
    output_types = {"fingerprint": "binary"}
    for name in other_cols:
        output_types |= {f"{name}_fingerprint": "binary", f"near_{name}": "double"}

    def compare_slice(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        signatures = compute_signatures(texts, spotting)
        columns = [to_binary(*signatures)]
        for other_signatures in (
            compute_signatures(column, spotting) for column in other_texts
        ):
            columns += [
                to_binary(*other_signatures),
                pa.array(pruned_jaccard(signatures, other_signatures, floor)),
            ]
        return pa.StructArray.from_arrays(columns, list(output_types))

    @F.arrow_udf(
        ", ".join(f"`{name}` {data_type}" for name, data_type in output_types.items())
    )
    def compare_udf(*columns: pa.Array) -> pa.Array:
        bounds = slice_bounds(
            np.max(
                [np.diff(from_binary(column, np.uint8)[1]) for column in columns],
                axis=0,
            )
        )
        return pa.concat_arrays(
            [
                compare_slice(*(column[start:end] for column in columns))
                for start, end in bounds
            ]
        )

    comparison = compare_udf(
        *(sanitise_text(column) for column in ("text", *other_cols.values()))
    )
    return df.withColumns({name: comparison[name] for name in output_types})


def group_by_fingerprint(
    docs: DataFrame,
    *,
    threshold: float = 0.7,
    spotting: SignatureConfig = SignatureConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_signatures` and `component_id` (the lowest id in its connected component) for each row.

    Documents are linked if their fingerprints have a Jaccard similarity of at least `threshold`. The search is
    exact: any such pair falls in the same or adjacent size partitions and shares one of the rarest signatures of
    each document (prefix filtering). Empty fingerprints and null ids are never linked.
    """

    def assign_buckets(keys_df: DataFrame) -> DataFrame:
        counts_df = keys_df.distinct().join(keys_df.groupBy("key").count(), "key")
        rank = F.row_number().over(
            Window.partitionBy("doc_id", "size").orderBy("count", "key")
        )
        max_unmatched = F.col("size") - F.floor(F.col("size") * threshold)
        prefix_df = counts_df.withColumn("rarity", rank).filter(
            (F.col("rarity") <= max_unmatched + 1) & (F.col("count") > 1)
        )
        partition = F.floor(F.log("size") / _partition_width(threshold))
        buckets = F.array(
            F.xxhash64("key", partition), F.xxhash64("key", partition + 1)
        )
        return prefix_df.select("doc_id", "size", F.explode(buckets).alias("bucket"))

    components_df = group_similar(
        docs,
        lambda texts: compute_signatures(texts, spotting),
        lambda *sets: sets,
        assign_buckets,
        threshold,
    )
    return components_df.withColumnRenamed("size", "n_signatures")


def compute_signatures(texts: pa.Array, spotting: SignatureConfig) -> Ragged:
    """Return the sorted, distinct signature hashes of each text."""
    words = split_on_whitespace_and_punctuation(texts)
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.offsets)
    stopword_hashes = np.unique(
        split_on_whitespace_and_punctuation(
            pa.array(spotting.anchors, pa.string())
        ).hashes()
    )
    is_stopword = (
        probe_hash_index(hashes, stopword_hashes, build_hash_index(stopword_hashes))
        >= 0
    )

    positions = np.arange(len(hashes))
    is_anchor = is_stopword | (positions == words.offsets[row_indices])
    is_anchor |= (
        positions - np.maximum.accumulate(positions * is_anchor) > _FALLBACK_WORDS
    ) & (hashes >> 62 == 0)
    anchors = np.flatnonzero(is_anchor)

    content_hashes = np.append(hashes[~is_stopword], np.uint64(0))
    content_offsets = sizes_to_offsets(~is_stopword)
    chain_starts = content_offsets[anchors + 1]
    text_ends = content_offsets[words.offsets[1:]][row_indices[anchors]]
    signatures = hashes[anchors]
    for step in range(1, spotting.chain_words + 1):
        content_indices = chain_starts + step * spotting.distance - 1
        signatures = combine_hashes(
            signatures,
            content_hashes[np.where(content_indices < text_ends, content_indices, -1)],
        )

    offsets = np.searchsorted(anchors, words.offsets)
    data, bounds = from_binary(texts, np.uint8)
    has_no_words = (np.diff(words.offsets) == 0) & (np.diff(bounds) > 0)
    text_hashes = hash_spans(data, bounds[:-1][has_no_words], bounds[1:][has_no_words])
    return sorted_unique_per_row(
        np.insert(signatures, offsets[:-1][has_no_words], text_hashes),
        offsets + sizes_to_offsets(has_no_words),
    )


def pruned_jaccard(left: Ragged, right: Ragged, floor: float) -> np.ndarray:
    """Return the Jaccard similarity of each pair of sets, or 0 if it is below `floor`.

    Pairs whose size ratio is below `floor` are pruned without computing their intersection.
    """
    (left_values, left_offsets), (right_values, right_offsets) = left, right
    min_sizes, max_sizes = np.sort(
        [np.diff(left_offsets), np.diff(right_offsets)], axis=0
    )
    overlap = np.zeros(len(min_sizes))
    for row in np.flatnonzero(min_sizes / np.maximum(max_sizes, 1) >= floor).tolist():
        pair = (
            left_values[left_offsets[row] : left_offsets[row + 1]],
            right_values[right_offsets[row] : right_offsets[row + 1]],
        )
        overlap[row] = len(np.intersect1d(*pair, assume_unique=True))
    similarity = np.divide(
        overlap,
        min_sizes + max_sizes - overlap,
        out=np.ones(len(overlap)),
        where=max_sizes > 0,
    )
    return np.where(similarity >= floor, similarity, 0.0)


def _partition_width(threshold: float) -> float:
    """Return an upper bound on the log-size difference of two similar sets, with a margin for rounding error."""
    return 1e-6 - math.log(threshold)
