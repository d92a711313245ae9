"""Utilities for passing texts to NumPy in size-bounded batches and splitting them into words."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from twintape.llm.arrays import from_binary, hash_spans

SPACE = ord(" ")
# Intermediate arrays use roughly 30x the memory of their input text, so this keeps a worker near 100 MB.
SLICE_BYTES = 2 << 20

# Byte translation tables: lowercase A-Z, and map either ASCII whitespace or all non-alphanumeric ASCII to a space.
_WHITESPACE_TO_SPACE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


class WordSpans(NamedTuple):
    """The words in a batch of texts, as spans of `data` with a space on either side. `offsets` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing A-Z only."""
    return _split_words(texts, _WHITESPACE_TO_SPACE)


def split_on_whitespace_and_punctuation(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace and punctuation, lowercasing all letters."""
    return _split_words(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)


def _split_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    data, offsets = from_binary(texts, np.uint8)
    data = np.frombuffer(
        np.insert(data, offsets, SPACE).tobytes().translate(translation_table), np.uint8
    )
    boundaries = np.flatnonzero(np.diff(data != SPACE)) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(
        data, starts, ends, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def sanitise_text(text: Column | str = "text") -> Column:
    """Prepare a text column for the operators: replace nulls with empty strings and repair invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_bounds(
    sizes: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges whose sizes each sum to about `target_size`. Rows are never split."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise([0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)])


def release_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses Python workers. Without this, the Arrow and libc allocators would each retain memory freed by
    earlier tasks, and a worker's memory usage would accumulate across stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `target_bytes` bytes in their `text` column."""
    for batch in batches:
        release_memory()
        for start, end in slice_bounds(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice of texts at a time."""

    @F.arrow_udf(return_type)
    def map_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        bounds = slice_bounds(pc.binary_length(texts).to_numpy())
        return pa.concat_arrays([func(texts[start:end]) for start, end in bounds])

    return map_udf(sanitise_text(text))
