"""Tests for spot signatures, checked against a brute-force implementation of their definition."""

import random

import numpy as np
import pytest

from twintape.llm.spot_signatures import (
    SignatureConfig,
    add_fingerprints,
    compare_texts,
    group_by_fingerprint,
)
from twintape.llm.tables import read_documents

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    brute_force_components,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

TEXT_PAIRS_SCHEMA = "text string, other string"
ANCHORS = ("the", "of", "is")


def generate_sentence(seed, num_words):
    rng = random.Random(seed)
    return [
        rng.choice(ANCHORS) if n % 4 == 0 else f"w{rng.randrange(30)}"
        for n in range(num_words)
    ]


def brute_force_signatures(words, length, distance):
    following_words = (
        [word for word in words[index + 1 :] if word not in ANCHORS]
        for index in range(len(words))
    )
    candidates = zip(words, following_words, strict=True)
    return {
        (word, *content[distance - 1 :: distance][:length])
        for word, content in candidates
        if word in ANCHORS
    }


def collect_similarities(pairs, **options):
    return [
        row.near_other
        for row in compare_texts(
            make_df(pairs, TEXT_PAIRS_SCHEMA), {"other": "other"}, **options
        ).collect()
    ]


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_computes_jaccard_similarity_of_signatures(length, distance):
    pairs = [
        (
            generate_sentence(n, 80),
            generate_sentence(n, 4 * n) + generate_sentence(99, 30 + n),
        )
        for n in range(20)
    ]
    signature_pairs = [
        (
            brute_force_signatures(left, length, distance),
            brute_force_signatures(right, length, distance),
        )
        for left, right in pairs
    ]
    text_pairs = [(" ".join(left), " ".join(right)) for left, right in pairs]
    actual = collect_similarities(
        text_pairs, floor=0, spotting=SignatureConfig(ANCHORS, length, distance)
    )
    assert actual == pytest.approx(
        [len(left & right) / len(left | right) for left, right in signature_pairs]
    )


def test_pruning_only_zeroes_similarities_below_threshold():
    pairs = [
        (" ".join(generate_sentence(1, 400)), " ".join(generate_sentence(1, num_words)))
        for num_words in range(4, 400, 9)
    ]
    assert collect_similarities(pairs, floor=0.4) == [
        value if value >= 0.4 else 0 for value in collect_similarities(pairs, floor=0)
    ]


def test_similarity_is_defined_for_non_prose_text():
    menu = [f"item{n}" for n in range(400)]
    pairs = [
        (None, ""),
        ("The end.", "the   END"),
        ("!!!", "!!!"),
        ("!!!", "???"),
        (None, "word"),
        (" | ".join(menu), " | ".join(reversed(menu))),
        (" | ".join(menu), " | ".join(menu[:300])),
    ]
    assert collect_similarities(pairs) == [
        1,
        1,
        1,
        0,
        0,
        0,
        pytest.approx(0.75, abs=0.15),
    ]


def test_fingerprints_are_independent_of_partitioning():
    docs = add_conflicting_columns(
        make_df(make_edge_case_rows(), DOCUMENTS_SCHEMA), "fingerprint"
    )
    baseline_rows, repartitioned_rows = (
        collect_sorted_rows(add_fingerprints(df), "text", "fingerprint")
        for df in (docs, docs.repartition(8))
    )
    assert baseline_rows == repartitioned_rows and len(baseline_rows) == len(
        make_edge_case_rows()
    )
    assert all(bool(text) == bool(fingerprint) for text, fingerprint in baseline_rows)


@pytest.mark.parametrize("percent", [30, 90])
def test_groups_match_brute_force(spark, tiny, percent):
    shared_prefix_rows = [
        (1000 + n, " ".join(generate_sentence(7, n**2))) for n in range(1, 40, 2)
    ]
    extra_df = make_df(
        [*shared_prefix_rows, (2000, None), (2001, "")], "doc_id bigint, text string"
    )
    docs = read_documents(spark, tiny).select("doc_id", "text").union(extra_df)
    fingerprints = collect_sorted_rows(add_fingerprints(docs), "doc_id", "fingerprint")
    signature_sets = {
        doc_id: set(np.frombuffer(fingerprint, "<u8").tolist())
        for doc_id, fingerprint in fingerprints
    }
    groups_df = group_by_fingerprint(docs, threshold=percent / 100)
    assert dict(
        collect_sorted_rows(groups_df, "doc_id", "component_id")
    ) == brute_force_components(signature_sets, percent)


def test_handles_empty_input():
    assert (
        add_fingerprints(make_documents_df([])).collect()
        == collect_similarities([])
        == []
    )
