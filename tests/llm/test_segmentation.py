"""Tests that check sampled SentencePiece encodings against exhaustive enumeration and by round-trip decoding."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from twintape.llm import queries
from twintape.llm.arrays import mix64
from twintape.llm.segmentation import PIECE_BPE, PieceModel, sample_segmentations
from twintape.llm.tokens import resolve_tokenizer_path

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_BPE))


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel(spark, resolve_tokenizer_path(PIECE_BPE), alpha=0.1)


def all_segmentations(text, processor):
    if not text:
        return [()]
    splits = (
        (processor.piece_to_id(text[:length]), text[length:])
        for length in range(1, len(text) + 1)
    )
    return [
        (piece_id, *tail)
        for piece_id, suffix in splits
        if piece_id
        for tail in all_segmentations(suffix, processor)
    ]


def draw_segmentations(model, text, num_trials, num_samples):
    seeds = mix64(np.arange(1, num_trials + 1, dtype=np.uint64))
    return list(model.lattice(pa.array([text] * num_trials)).draw(seeds, num_samples))


def test_requesting_excess_samples_returns_each_segmentation_once(model, library):
    [samples] = draw_segmentations(model, "the cat", 1, 10_000)
    assert sorted(tuple(sample.ids) for sample in samples) == sorted(
        all_segmentations("▁the▁cat", library)
    )
    assert sum(math.exp(sample.log_probability) for sample in samples) == pytest.approx(
        1
    )
    assert {sample.log_inclusion for sample in samples} == {0}


def test_distribution_matches_sampling_without_replacement(model):
    probs = {
        tuple(sample.ids): math.exp(sample.log_probability)
        for sample in draw_segmentations(model, "at it", 1, 999)[0]
    }
    trials = draw_segmentations(model, "at it", 12_000, 3)
    first_counts, second_counts = (
        Counter(tuple(trial[index].ids) for trial in trials) for index in (0, 1)
    )
    weights = Counter()
    for sample in (sample for trial in trials for sample in trial):
        weights[tuple(sample.ids)] += math.exp(
            sample.log_probability - sample.log_inclusion
        )
    for ids, prob in probs.items():
        second_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in probs.items()
            if other_ids != ids
        )
        actual = [
            counts[ids] / len(trials)
            for counts in (first_counts, second_counts, weights)
        ]
        assert actual == pytest.approx([prob, second_prob, prob], abs=0.015)


def test_sample_documents_round_trip(spark, tiny, library):
    texts = load_sample_texts(tiny)
    rows = queries.sampled_segmentations(spark, tiny).collect()
    assert (
        len({(row.doc_id, tuple(row.ids)) for row in rows})
        == len(rows)
        == 3 * len(texts)
    )
    assert all(
        row.round_trip and library.decode(row.ids) == texts[row.doc_id] for row in rows
    )
    assert all(-math.inf < row.log_inclusion <= 0 for row in rows)


def test_edge_case_rows_round_trip(model, library):
    rows = [*make_edge_case_rows(), (20, "  ▁marked <s> <0x41>  ", None, None)]
    sampled_df = sample_segmentations(
        add_conflicting_columns(make_df(rows, DOCUMENTS_SCHEMA), "ids", "sample_no"),
        model,
        samples=2,
    )
    texts = {doc_id: text or "" for doc_id, text, *_ in rows}
    decoded_rows = sampled_df.withColumn("decoded", model.decode()).collect()
    assert all(
        row.decoded == library.decode(row.ids) == texts[row.doc_id]
        and row.key == "clash"
        for row in decoded_rows
    )
    counts = Counter(row.doc_id for row in decoded_rows)
    assert set(counts) == set(texts) and [
        counts[doc_id] for doc_id in (None, 0, 1, 6, 7)
    ] == [1, 1, 1, 4, 2]


def test_samples_depend_only_on_text_key_and_seed(model):
    docs = make_documents_df(
        [generate_text(1, 50), generate_text(1, 50), generate_text(2, 9)]
    )
    batch_rows = collect_sorted_rows(
        sample_segmentations(docs.coalesce(1), model), "doc_id", "sample_no", "ids"
    )
    single_doc_rows = collect_sorted_rows(
        sample_segmentations(docs.filter("doc_id = 1"), model),
        "doc_id",
        "sample_no",
        "ids",
    )
    assert single_doc_rows == batch_rows[3:6] and batch_rows[0][2] != batch_rows[3][2]
    assert (
        collect_sorted_rows(
            sample_segmentations(docs, model, seed=1), "doc_id", "sample_no", "ids"
        )
        != batch_rows
    )


def test_decode_skips_control_and_invalid_ids(model, library):
    hello_ids = library.encode("hello")
    invalid_utf8_id = library.piece_to_id("<0xFF>")
    id_arrays = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -1, 10**6, *hello_ids],
        [invalid_utf8_id],
    ]
    decoded_rows = (
        make_df([(ids,) for ids in id_arrays], "ids array<int>")
        .select(model.decode())
        .collect()
    )
    assert [text for (text,) in decoded_rows] == ["", "", "hello", "hello", "�"]


def test_handles_empty_input(model):
    assert sample_segmentations(make_documents_df([]), model).collect() == []
