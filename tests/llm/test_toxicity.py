"""Tests for the toxicity classifier. The insults in these texts are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from twintape.llm import queries
from twintape.llm.tables import read_labels
from twintape.llm.toxicity import (
    TrainingConfig,
    _build_subword_bags,
    _sample_examples,
    _select_top_buckets,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "nincompoop", "numbskull"]


@pytest.fixture(scope="module")
def examples():
    texts = [
        generate_text(n, 40)
        + (f" you {INSULTS[n % 3]}." if n % 4 == 0 else " you there.")
        for n in range(240)
    ]
    return make_documents_df(texts), make_df(
        [(n, int(n % 4 == 0)) for n in range(240)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_held_out_accuracy_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(read_labels(spark, data_dir).toPandas())
    assert (held_out.predicted == held_out.toxic).mean() > 0.95
    assert held_out[held_out.predicted == 1].toxic.mean() > 0.95


def test_subwords_generalize_to_unseen_misspellings(model):
    suffixes = ["BLOCKHEADS!", "nincompooop", "numbskul", "neighbour", "there"]
    scored = score_toxicity(
        make_documents_df(
            f"{generate_text(999, 25)} you {suffix}" for suffix in suffixes
        ),
        model,
    )
    assert [
        predicted for _, predicted in collect_sorted_rows(scored, "doc_id", "predicted")
    ] == [1, 1, 1, 0, 0]


def test_score_matches_softmax_of_mean_embedding_logits(model):
    text = f"{generate_text(5, 90)} blockhead"
    subwords, _ = _build_subword_bags(pa.array([text])).by_text()
    embeddings = dict(zip(model.buckets, model.embeddings, strict=True))
    mean_embedding = sum(embeddings.get(bucket, 0) for bucket in subwords) / len(
        subwords
    )
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    assert score_toxicity(
        make_documents_df([text]), model
    ).first().score == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_subwords_include_whole_word_and_char_ngrams_of_length_3_to_5():
    assert _build_subword_bags(pa.array(["é", "", "Café, café"])).sizes.tolist() == [
        2,
        0,
        2 * (1 + 4 + 3 + 2),
    ]


def test_detects_insults_at_end_of_long_text(model):
    clean_text = generate_text(1, 50_000)
    assert collect_sorted_rows(
        drop_toxic(
            make_documents_df([clean_text, clean_text + " numbskull" * 1500]), model
        ),
        "doc_id",
    ) == [(0,)]


def test_training_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    examples, model
):
    docs, labels = examples
    invalid_labels = make_df([(None, 1), (1, None), (2, 7), (10_000, 1)], LABELS_SCHEMA)
    retrained = fit_toxicity(
        add_conflicting_columns(docs.union(docs), "toxic").repartition(5),
        labels.union(labels).union(invalid_labels),
    )
    np.testing.assert_array_equal(retrained.embeddings, model.embeddings)


def test_training_sample_is_capped_per_label(examples):
    balanced_model = fit_toxicity(
        *examples, TrainingConfig(documents_per_label=20, min_evidence=1000)
    )
    assert score_toxicity(
        make_documents_df([""]), balanced_model
    ).first().score == pytest.approx(20.25 / 41, abs=0.01)


def test_sampling_deduplicates_by_doc_id():
    docs = make_df(
        [
            *((1, f"version {n:03}", None, None) for n in range(500)),
            (2, None, None, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    assert collect_sorted_rows(
        _sample_examples(
            docs, make_df([(1, 1), (2, 0)], LABELS_SCHEMA), TrainingConfig()
        )
    ) == [("", 0), ("version 499", 1)]


def test_feature_selection_drops_common_weakly_predictive_word():
    clean_rows = [("the" if n % 100 < 45 else "", 0) for n in range(2000)]
    toxic_rows = [
        ("the numbskull" if n % 100 < 55 else "numbskull", 1) for n in range(2000)
    ]
    training_df = make_df(clean_rows + toxic_rows, "text string, toxic int")
    insult_buckets, common_buckets = (
        set(_build_subword_bags(pa.array([word])).subwords)
        for word in ("numbskull", "the")
    )
    assert (
        set(_select_top_buckets(training_df, TrainingConfig(min_evidence_per_text=0)))
        == insult_buckets | common_buckets
    )
    assert set(_select_top_buckets(training_df, TrainingConfig())) == insult_buckets


def test_scores_all_edge_case_rows(model):
    scored = score_toxicity(
        add_conflicting_columns(
            make_df(make_edge_case_rows(), DOCUMENTS_SCHEMA), "score", "predicted"
        ),
        model,
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(
        0 < row.score < 0.5 and row.predicted == 0 and row.key == "clash"
        for row in scored
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1


def test_model_trained_without_labels_predicts_non_toxic(caplog):
    model = fit_toxicity(make_documents_df([]), make_df([], LABELS_SCHEMA))
    assert "same score" in caplog.text
    assert collect_sorted_rows(
        score_toxicity(make_documents_df(["numbskull"]), model), "predicted"
    ) == [(0,)]
    assert score_toxicity(make_documents_df([]), model).collect() == []
