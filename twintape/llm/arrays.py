"""NumPy helpers used inside Spark tasks: 64-bit hashing, ragged arrays and a hash index.

A ragged array is a flat array of values with `offsets`: row i is `values[offsets[i] : offsets[i + 1]]`.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Combine each hash with another hash or a counter. The result depends on argument order."""
    return mix64(
        hashes * _GOLDEN_RATIO + np.asarray(other).astype(np.uint64, copy=False)
    )


def hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform floats in the open interval (0, 1)."""
    return ((hashes >> 12).view(np.int64) + 0.5) * 2.0**-52


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span `data[start:end]`, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = combine_hashes(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
        lengths + 1,
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(
        np.ones_like(extra_chunk_counts), extra_chunk_counts
    )
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    chunks = (
        uint64_view[starts[span_ids] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        combine_hashes(mix64(chunks), -chunk_offsets),
        sizes_to_offsets(extra_chunk_counts),
    )
    return hashes


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array, returning new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative position per distinct value, and each input value's index into those positions."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(codes))
    return positions, codes


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, which Spark can transfer without per-element overhead."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a read-only ragged array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), sizes_to_offsets([])
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def build_hash_index(keys: np.ndarray) -> np.ndarray:
    """Build an open-addressing index of distinct hashes, load factor <= 0.25. Slots hold a position in `keys` or -1."""
    slots = np.full(4 << len(keys).bit_length(), -1, np.int32)
    pending = np.arange(len(keys))
    probe_slots = _home_slots(keys, slots)
    while len(pending):
        is_free = slots[probe_slots] < 0
        slots[probe_slots[is_free]] = pending[is_free]
        has_collision = slots[probe_slots] != pending
        pending = pending[has_collision]
        probe_slots = (probe_slots[has_collision] + 1) % len(slots)
    return slots


def probe_hash_index(
    query_keys: np.ndarray, keys: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Return the position of each query key in `keys`, or -1 if absent. `slots` must be `build_hash_index(keys)`."""
    probe_slots = _home_slots(query_keys, slots)
    positions = slots.take(probe_slots).astype(np.int64)
    if len(keys) == 0:
        return positions
    pending = np.flatnonzero((positions >= 0) & (keys.take(positions) != query_keys))
    probe_slots = probe_slots[pending]
    while len(pending):
        probe_slots = (probe_slots + 1) & (len(slots) - 1)
        positions[pending] = candidates = slots.take(probe_slots)
        collisions = np.flatnonzero(
            (candidates >= 0) & (keys.take(candidates) != query_keys[pending])
        )
        pending = pending[collisions]
        probe_slots = probe_slots[collisions]
    return positions


def _home_slots(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) & (len(slots) - 1)
