"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from twintape.llm import queries
from twintape.llm.arrays import mix64, sizes_to_offsets
from twintape.llm.near_duplicates import (
    choose_band_width,
    drop_near_duplicates,
    find_near_duplicates,
    compute_sketches,
)

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows


def make_shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_duplicates(texts, width, threshold_pct):
    shingle_sets = {
        doc_id: make_shingles(text, width) for doc_id, text in texts.items()
    }
    roots = brute_force_components(shingle_sets, threshold_pct)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in sorted(roots.items())
    ]


def apply_random_edits(text, num_edits, rng):
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"w{rng.randrange(10**9)}"
    return " ".join(tokens)


def test_sample_document_groups_match_brute_force(spark, small):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, small)
    ) == brute_force_near_duplicates(load_sample_texts(small), 3, 85)


@pytest.mark.parametrize("block_elements", [8_000, 1_000_000])
def test_large_cluster_near_threshold_and_long_chain_match_brute_force(block_elements):
    rng = random.Random(3)
    original = generate_text(1, 150)
    chain = [generate_text(2, 100)]
    variants = [apply_random_edits(original, rng.randrange(7), rng) for _ in range(150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    extended_texts = [f"{original} {generate_text(n, 40)}" for n in range(10, 40)]
    texts = (
        variants
        + [apply_random_edits(text, 2, rng) for text in variants[:60]]
        + chain
        + extended_texts
    )
    rng.shuffle(texts)
    groups_df = find_near_duplicates(
        make_documents_df(texts),
        shingle_words=3,
        threshold=0.85,
        block_elements=block_elements,
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(
        dict(enumerate(texts)), 3, 85
    )


def test_similarity_threshold_is_inclusive():
    text_specs = [("a", 17), ("a", 20), ("b", 16), ("b", 19)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(num_words))
        for prefix, num_words in text_specs
    ]
    groups_df = find_near_duplicates(
        make_documents_df(texts), shingle_words=1, threshold=0.85
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_deduplicates_edge_case_rows():
    rows = [
        *make_edge_case_rows(),
        (20, "X", None, None),
        (21, generate_text(0, 59_000), None, None),
        (None, "x", None, None),
    ]
    docs = add_conflicting_columns(
        make_df(rows, DOCUMENTS_SCHEMA), "kept", "component_id", "copies"
    )
    expected = brute_force_near_duplicates(
        {doc_id: text for doc_id, text, *_ in rows if doc_id is not None}, 5, 80
    )
    null_id_rows = [(None, 0, None, True), (None, 1, None, True)]
    assert collect_sorted_rows(find_near_duplicates(docs)) == null_id_rows + sorted(
        [*expected, expected[6]]
    )

    reordered_df = docs.select(*(f"`{name}`" for name in reversed(docs.columns)))
    deduplicated_df = drop_near_duplicates(reordered_df)
    assert deduplicated_df.dtypes == reordered_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (None,)] + [
        (doc_id,) for doc_id, *_, is_kept in expected if is_kept
    ]


def test_handles_empty_input():
    assert drop_near_duplicates(make_documents_df([])).collect() == []


@pytest.mark.parametrize("size", [1, 4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    trials = 100
    elements = mix64(np.arange(1, 300 * size + 1, dtype=np.uint64)).reshape(
        100, 3 * size
    )
    offsets = sizes_to_offsets([2 * size] * trials)
    left, right = (
        compute_sketches(subset.reshape(-1), offsets, 64)
        for subset in (elements[:, : 2 * size], elements[:, size:])
    )
    assert left.max() < np.iinfo(np.uint64).max
    match_rates = (left == right).mean(axis=1)
    assert match_rates.mean() == pytest.approx(1 / 3, abs=0.02)
    assert match_rates.std() < 1.25 * (2 / 9 / 64) ** 0.5


def test_lower_threshold_reduces_band_width():
    assert [
        choose_band_width(threshold, 192, 1e-6) for threshold in (1.0, 0.85, 0.8, 0.5)
    ] == [192, 6, 5, 2]
    with pytest.raises(ValueError, match="too small"):
        choose_band_width(0.01, 192, 1e-6)
