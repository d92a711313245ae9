"""Tests for the NumPy helpers, checked against pure Python equivalents."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from twintape.llm.arrays import (
    from_binary,
    build_hash_index,
    hash_spans,
    probe_hash_index,
    sizes_to_offsets,
    sorted_unique_per_row,
    to_binary,
)
from twintape.llm.blocks import RecordLayout
from twintape.llm.text import split_on_whitespace

from tests.llm.corpus import words

no_deadline = settings(deadline=None)


@no_deadline
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\x00", b"a", b"abcdefgh", b"12345678"]), max_size=5
        ).map(b"".join)
    )
)
def test_hashes_are_equal_iff_spans_are_equal(spans):
    data, offsets = from_binary(pa.array(spans, pa.binary()), np.uint8)
    hashes = hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert (
        len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes, strict=True)))
    )


@no_deadline
@given(st.lists(st.lists(st.integers(0, 5)), min_size=1))
def test_sorted_unique_rows_round_trip_through_binary_column(rows):
    flat = np.array([value for row in rows for value in row], np.uint64)
    column = to_binary(
        *sorted_unique_per_row(flat, sizes_to_offsets([len(row) for row in rows]))
    )
    values, offsets = from_binary(column[1:], np.uint64)
    assert [values[start:end].tolist() for start, end in pairwise(offsets)] == [
        sorted(set(row)) for row in rows[1:]
    ]


@no_deadline
@given(st.lists(st.integers(0, 40), unique=True), st.lists(st.integers(0, 40)))
def test_hash_index_handles_collisions_in_last_slot(keys, probe_keys):
    stored_hashes, probe_hashes = (
        np.array(values, np.uint64) << 20 | 0xFFFFF for values in (keys, probe_keys)
    )
    indices = probe_hash_index(
        probe_hashes, stored_hashes, build_hash_index(stored_hashes)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in probe_keys
    ]


@no_deadline
@given(st.lists(st.text(" \t\n\x0b\x1c aZÉ.🙂")))
def test_splits_words_on_ascii_whitespace(texts):
    spans = split_on_whitespace(pa.array(texts, pa.string()))
    tokens = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    assert [tokens[start:end] for start, end in pairwise(spans.offsets)] == [
        words(text) for text in texts
    ]


def test_record_layout_groups_by_shard_and_preserves_order():
    layout = RecordLayout(key=np.uint64, weight=np.float32)
    rows = layout.rows(np.array([2, 0, 2, 0]), key=np.arange(4), weight=0.5)
    assert rows["shard"].to_pylist() == [0, 2]
    assert layout.read(rows).key.tolist() == [1, 3, 0, 2]
    assert layout.read(rows).weight.tolist() == [0.5] * 4
    assert len(layout.rows(3, key=np.arange(0), weight=0.5)) == 0
