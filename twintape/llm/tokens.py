"""Shuffle-free token counting and encoding with a byte-level BPE tokenizer.

The tokenizer splits text into pre-tokens (words, numbers, punctuation, whitespace) and encodes each independently.
A small set of pre-tokens dominates a corpus, so tasks look them up by 64-bit hash: first in a broadcast table of
frequent pre-tokens, then in the Python worker's cache. Only cache misses are passed to the tokenizer.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from twintape.llm.arrays import (
    distinct,
    from_binary,
    build_hash_index,
    hash_spans,
    probe_hash_index,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
)
from twintape.llm.text import SPACE, map_texts, slice_text_batches, sanitise_text

BYTE_BPE = "byte_bpe_50k.json"

# Slots in each worker's cache, and token ids budgeted per slot: 32 MB in total, regardless of pre-token length.
_CACHE_ENTRIES = 1 << 20
_IDS_PER_ENTRY = 4
_SAMPLING_TASKS = 8

_LETTER, _DIGIT, _OTHER, _BLANK = range(4)
# A character belongs to a class if it forms a single pre-token with that class's probe character.
_CLASS_PROBES = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
# The vocabulary maps printable bytes to themselves and all other bytes to consecutive code points starting at 256.
_IS_PRINTABLE = np.isin(np.arange(256), [ord(char) for char in ByteLevel.alphabet()])
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class PreTokens(NamedTuple):
    """Pre-token i is `data[bounds[i] : bounds[i + 1]]`. `offsets` groups the pre-tokens by text."""

    data: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def contents(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of the pre-tokens at `indices` as a ragged array."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return self.data[
            concat_ranges(self.bounds[indices], lengths)
        ], sizes_to_offsets(lengths)


class _PreTokenCache:
    """A fixed-size, direct-mapped cache from pre-token hash to token ids. A slot collision evicts the older entry."""

    def __init__(self, capacity: int) -> None:
        self._keys = np.zeros(capacity, np.uint64)
        self._starts, self._counts = np.zeros((2, capacity), np.int32)
        self._ids = np.empty(capacity * _IDS_PER_ENTRY, np.uint32)
        self._used = 0

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all cache hits, and the token count per key (0 for a miss)."""
        slots = self._places(keys)
        counts = self._counts[slots] * (self._keys[slots] == keys)
        return self._ids[concat_ranges(self._starts[slots], counts)], counts

    def put(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Cache a ragged array of token ids unless it exceeds the total capacity. Clear the cache first if it is full."""
        if len(ids) > len(self._ids):
            return
        if self._used + len(ids) > len(self._ids):
            self._counts[:], self._used = 0, 0
        slots, rows = np.unique(self._places(keys), return_index=True)
        self._keys[slots] = keys[rows]
        self._starts[slots], self._counts[slots] = (
            self._used + offsets[rows],
            np.diff(offsets)[rows],
        )
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys % len(self._keys)).view(np.int64)


class CachingEncoder:
    """An encoder that matches `tokenizers` without added special tokens, truncation or padding. Usable in Spark tasks.

    The file is read on the driver and broadcast, so executors don't need it. Workers retain a broadcast value
    across tasks, so it is also used to hold the loaded tokenizer and the cache.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not has_supported_options
            or config["normalizer"]
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without a normalizer or prefix space"
            )
        self._special_strings = [token["content"] for token in config["added_tokens"]]
        self._worker = spark.sparkContext.broadcast({"definition": json.dumps(config)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of uint32 token ids."""
        pre_tokens = self.split(texts)
        unique_indices, inverse = distinct(pre_tokens.hashes)
        ids, offsets = self.encode_pre_tokens(pre_tokens, unique_indices)
        counts = np.diff(offsets)[inverse]
        return (
            ids[concat_ranges(offsets[inverse], counts)],
            sizes_to_offsets(counts)[pre_tokens.offsets],
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts at the tokenizer's pre-token boundaries.

        Boundaries that depend on more than the adjacent characters are deferred to the tokenizer: those after an
        apostrophe, at non-ASCII whitespace, and anywhere in a text containing a special token. Skipping a boundary
        never changes the token ids.
        """
        data, offsets = from_binary(texts, np.uint8)
        classes = self._classes(data)
        is_whitespace = classes == _BLANK
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        # The last whitespace character before a word joins the word if it is a space; otherwise it is its own pre-token.
        precedes_word = (
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_boundary[1:-1]
            & (data[:-1] < 0x80)
        )
        is_boundary[1:-1] |= (
            (classes[1:] != classes[:-1])
            & ~is_whitespace[:-1]
            & (data[:-1] != ord("'"))
        )
        is_boundary[1:-1] |= precedes_word & (data[:-1] != SPACE)
        is_boundary[:-2] |= precedes_word
        for special_token in self._special_strings:
            for row in np.flatnonzero(pc.match_substring(texts, special_token)):
                is_boundary[offsets[row] + 1 : offsets[row + 1]] = False
        bounds = np.flatnonzero(is_boundary)
        return PreTokens(
            data,
            bounds,
            hash_spans(data, bounds[:-1], bounds[1:]),
            np.searchsorted(bounds, offsets),
        )

    def encode_pre_tokens(
        self, pre_tokens: PreTokens, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pre-tokens at `indices` as a ragged array of token ids, using the worker's cache where possible."""
        worker_state = self._worker.value
        if "cache" not in worker_state:
            worker_state["cache"] = _PreTokenCache(_CACHE_ENTRIES)
        keys = pre_tokens.hashes[indices]
        cached_ids, counts = worker_state["cache"].get(keys)
        is_miss = counts == 0
        new_ids, new_offsets = self._encode_anew(*pre_tokens.contents(indices[is_miss]))
        worker_state["cache"].put(keys[is_miss], new_ids, new_offsets)
        counts[is_miss] = np.diff(new_offsets)
        is_new = np.repeat(is_miss, counts)
        ids = np.empty(len(is_new), np.uint32)
        ids[is_new], ids[~is_new] = new_ids, cached_ids
        return ids, sizes_to_offsets(counts)

    def _encode_anew(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of pre-tokens with the tokenizer, bypassing the cache.

        Only pre-tokens in which `split` may have skipped a boundary run through the full tokenizer pipeline. The
        rest go directly to the BPE model, which is several times faster.
        """
        tokenizer = self._tokenizer()
        texts = to_binary(data, offsets).cast(pa.string())
        may_split = (data == ord("'")) | (data >= 0x80) & (
            self._classes(data) == _BLANK
        )
        needs_pipeline = row_sums(may_split.astype(np.int32), offsets) > 0
        for special_token in self._special_strings:
            needs_pipeline |= pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        tokenize = tokenizer.model.tokenize
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        encoded = [
            (
                tokenizer.encode(
                    data[start:end].tobytes().decode(), add_special_tokens=False
                ).ids
                if use_pipeline
                else [token.id for token in tokenize(byte_level_text[start:end])]
            )
            for (start, end), use_pipeline in zip(
                pairwise(offsets.tolist()), needs_pipeline.tolist(), strict=True
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), sizes_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _tokenizer(self) -> Tokenizer:
        worker_state = self._worker.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = Tokenizer.from_str(worker_state["definition"])
        return worker_state["tokenizer"]

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte, according to the tokenizer's own Unicode tables."""
        pre_tokenize = self._tokenizer().pre_tokenizer.pre_tokenize_str

        def classify(code_point: int) -> int:
            matches = (
                class_id
                for class_id, probe in _CLASS_PROBES.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            return next(matches, _BLANK)

        translation_table = bytes(map(classify, range(0x80))).ljust(256)
        classes = np.frombuffer(bytearray(data).translate(translation_table), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique_indices, inverse = distinct(code_points)
        class_lookup = np.array(
            [
                classify(code_point)
                for code_point in code_points[unique_indices].tolist()
            ],
            np.uint8,
        )
        classes[non_ascii] = class_lookup[inverse][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    table_entries: int = 1 << 19,
    sample_bytes: int = 64 << 20,
) -> DataFrame:
    """Add `n_tokens`, the exact token count of each text; 0 for null or empty text.

    The broadcast lookup table holds token counts for up to `table_entries` of the most frequent pre-tokens in a
    sample of about `sample_bytes`. Both settings only affect how often the tokenizer is called, never the result.
    """
    encoder = CachingEncoder(docs.sparkSession, tokenizer_path)
    keys, lengths = _build_token_count_table(docs, encoder, table_entries, sample_bytes)
    # A lookup miss returns index -1, which selects the appended 0.
    lookup_table = docs.sparkSession.sparkContext.broadcast(
        (keys, build_hash_index(keys), np.append(lengths, np.int32(0)))
    )

    def count_slice_tokens(texts: pa.Array) -> pa.Array:
        table_keys, hash_index, table_lengths = lookup_table.value
        pre_tokens = encoder.split(texts)
        indices = probe_hash_index(pre_tokens.hashes, table_keys, hash_index)
        counts = table_lengths[indices].astype(np.int64)
        misses = np.flatnonzero(indices < 0)
        unique_indices, inverse = distinct(pre_tokens.hashes[misses])
        counts[misses] = np.diff(
            encoder.encode_pre_tokens(pre_tokens, misses[unique_indices])[1]
        )[inverse]
        return pa.array(row_sums(counts, pre_tokens.offsets))

    return docs.withColumn("n_tokens", map_texts(count_slice_tokens, "bigint"))


def _build_token_count_table(
    docs: DataFrame, encoder: CachingEncoder, max_entries: int, sample_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and token counts of the most frequent pre-tokens in a sample.

    A fixed number of tasks each compute a local top-k, so this step doesn't shuffle pre-tokens either.
    """

    def find_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in slice_text_batches(batches):
            pre_tokens = encoder.split(batch["text"])
            unique_indices, inverse = distinct(pre_tokens.hashes)
            lengths = np.diff(
                encoder.encode_pre_tokens(pre_tokens, unique_indices)[1]
            ).astype(np.int32)
            keys = pre_tokens.hashes[unique_indices].view(np.int64)
            counts = pa.table(
                {"key": keys, "length": lengths, "count": np.bincount(inverse)}
            )
            top_k = [_top_by_count(pa.concat_tables([*top_k, counts]), max_entries)]
        for counts in top_k:
            yield from counts.to_batches()

    texts_df = docs.select(sanitise_text().alias("text"))
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sample_df = texts_df.sample(
        min(1.0, sample_bytes / total_bytes), seed=0
    ).repartition(_SAMPLING_TASKS)
    frequent = _top_by_count(
        sample_df.mapInArrow(
            find_top_pre_tokens, "key long, length int, count long"
        ).toArrow(),
        max_entries,
    )
    return frequent["key"].to_numpy().view(np.uint64), frequent["length"].to_numpy()


def _top_by_count(counts: pa.Table, max_entries: int) -> pa.Table:
    totals = counts.group_by(["key", "length"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return (
        totals.rename_columns({"count_sum": "count"})
        .sort_by([("count", "descending")])
        .slice(0, max_entries)
    )
