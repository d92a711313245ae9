"""Pack tokenized documents into training sequences of several context sizes.

The method follows Yao et al., "Hierarchical Balance Packing" (2025):

1. Each document is split into full windows of the longest tier. The remainder goes to the shortest tier it fits in.
2. Tiers are packed from longest to shortest, greedily taking the longest piece that still fits.
3. Gaps are filled from the shorter tiers. A piece is split to avoid padding only when no whole piece fits.
4. Each tier's sequences are sorted by attention cost and batched into steps, to balance the load across devices.

Documents are hash-partitioned into groups of a few megabytes, and each group is packed by one task. That is the only
shuffle, and the result doesn't depend on how the input is partitioned.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.llm.arrays import sizes_to_offsets, to_binary
from twintape.llm.text import slice_text_batches, sanitise_text
from twintape.llm.tokens import CachingEncoder

_SEQUENCES_SCHEMA = """sequence_id bigint, step bigint, tier bigint, ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"""
_ID_BYTES = 4
# A worker holds a whole group, the tokenizer and its cache, so the working arrays have to be small.
_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing and training batch sizes.

    Attributes:
        tiers: the context sizes, in ascending order.
        step_tokens: token budget per training step. All sequences in a step have the same tier.
        end_id: the end-of-document token id, appended to each document.
        group_bytes: target bytes of text packed per task. Each group may end with one partially filled sequence.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    step_tokens: int = 16_384
    end_id: int = 0
    group_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(f"tiers must be positive and ascending, not {self.tiers}")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError("a step must hold a sequence of the longest tier")


class _Piece(NamedTuple):
    length: int
    document: int
    start: int


class _Sequence(NamedTuple):
    tier: int
    pieces: list[_Piece]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize `docs` and pack them into sequences. Every token appears in exactly one piece of one sequence.

    A null or empty text produces only the end-of-document token. Duplicate rows and rows with a null id are packed
    like any other.

    Returns:
        One row per sequence, with `sequence_id`; `step`, shared by the sequences in a training step; `tier`, the
        context size; `ids`, the token ids as little-endian unsigned 32-bit integers without padding; and `pieces`,
        each with `doc_id`, its `start` in the document, `length`, the document's `doc_tokens`, and its `offset`
        in the sequence.
    """
    encoder = CachingEncoder(docs.sparkSession, tokenizer_path)
    # Add a fixed overhead per row, since even an empty document takes some memory.
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    num_groups = total_bytes // config.group_bytes + 1

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        documents = []
        for batch in slice_text_batches(rows.to_batches(), _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], config.end_id)
            documents += np.split(
                terminated_ids, offsets[1:-1] + np.arange(1, len(batch))
            )
        steps = list(
            _build_balanced_steps(
                _pack([len(ids) for ids in documents], config.tiers), config.step_tokens
            )
        )
        return _to_rows(
            steps,
            documents,
            rows["doc_id"].combine_chunks(),
            first_id=rows["group"][0].as_py() << 32,
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    keyed = texts.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_groups))
    )
    return keyed.groupBy("group").applyInArrow(pack_group, _SEQUENCES_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its fields, slice of `ids`, and sequence columns."""
    pieces = sequences.select(F.inline("pieces"), "ids", "sequence_id", "step", "tier")
    return pieces.withColumn(
        "ids",
        F.substring(
            "ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
        ),
    )


class _TieredPiecePool:
    """Pool of pieces to be packed, each stored in the shortest tier it fits in and sorted by length."""

    def __init__(self, sizes: tuple[int, ...]) -> None:
        self._sizes = sizes
        self._waiting: dict[int, list[_Piece]] = {size: [] for size in sizes}

    def tier_of(self, length: int) -> int:
        return self._sizes[bisect_left(self._sizes, length)]

    def add(self, piece: _Piece) -> None:
        insort(self._waiting[self.tier_of(piece.length)], piece)

    def has_pieces(self, tier: int) -> bool:
        return bool(self._waiting[tier])

    def take(self, capacity: int) -> _Piece | None:
        """Pop the longest piece that fits, or else split the shortest to fit. Return None if the pool is empty."""
        for pieces in reversed(self._waiting.values()):
            if num_fitting := bisect_right(
                pieces, capacity, key=lambda piece: piece.length
            ):
                return pieces.pop(num_fitting - 1)
        for pieces in self._waiting.values():
            if pieces:
                length, doc_idx, start = pieces.pop(0)
                self.add(_Piece(length - capacity, doc_idx, start + capacity))
                return _Piece(capacity, doc_idx, start)
        return None


def _pack(lengths: list[int], tiers: tuple[int, ...]) -> Iterator[_Sequence]:
    pool = _TieredPiecePool(tiers)
    max_tier = tiers[-1]
    for doc_idx, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield _Sequence(max_tier, [_Piece(max_tier, doc_idx, start)])
        if remainder:
            pool.add(_Piece(remainder, doc_idx, length - remainder))
    for tier in reversed(tiers):
        while pool.has_pieces(tier):
            pieces, capacity = [], tier
            while capacity and (piece := pool.take(capacity)):
                pieces.append(piece)
                capacity -= piece.length
            yield _Sequence(tier, pieces)


def _build_balanced_steps(
    sequences: Iterator[_Sequence], step_tokens: int
) -> Iterator[list[_Sequence]]:
    """Yield batches of sequences with the same tier and similar attention cost.

    Attention doesn't cross piece boundaries, so a sequence's cost is the sum of its squared piece lengths.
    """
    ordered = sorted(
        sequences,
        key=lambda sequence: (
            sequence.tier,
            sum(piece.length**2 for piece in sequence.pieces),
        ),
    )
    for tier, tier_sequences in groupby(ordered, key=lambda sequence: sequence.tier):
        tier_sequences, batch_size = list(tier_sequences), step_tokens // tier
        yield from (
            tier_sequences[start : start + batch_size]
            for start in range(0, len(tier_sequences), batch_size)
        )


def _to_rows(
    steps: list[list[_Sequence]],
    documents: list[np.ndarray],
    doc_ids: pa.Array,
    first_id: int,
) -> pa.Table:
    sequences = [sequence for step in steps for sequence in step]
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    ids = np.concatenate(
        [
            documents[doc_idx][start : start + length]
            for length, doc_idx, start in pieces
        ]
    )
    lengths, doc_indices, starts = np.array(pieces).T
    list_offsets = sizes_to_offsets([len(sequence.pieces) for sequence in sequences])
    piece_offsets = sizes_to_offsets(lengths)
    sequence_offsets = piece_offsets[list_offsets]
    fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": np.array([len(document) for document in documents])[doc_indices],
        "offset": piece_offsets[:-1]
        - np.repeat(sequence_offsets[:-1], np.diff(list_offsets)),
    }
    return pa.table(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "step": first_id
            + np.repeat(np.arange(len(steps)), [len(step) for step in steps]),
            "tier": [sequence.tier for sequence in sequences],
            "ids": to_binary(ids, sequence_offsets),
            "pieces": pa.ListArray.from_arrays(
                list_offsets, pa.record_batch(fields).to_struct_array()
            ),
        }
    )
