"""Tests that check the Pitman-Yor sampler against exact distributions and the model's scores against raw counts."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from twintape.llm import queries
from twintape.llm.pitman_yor import SamplingConfig, fit_pitman_yor, score_texts
from twintape.llm.seating import draw_tables, log_stirling_numbers

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows

# Use many shards and broadcast very few terms so that small inputs exercise the large-corpus code paths.
MULTI_SHARD_CONFIG = SamplingConfig(
    context_strength=1,
    parent_strength=1,
    burn_in=0,
    samples=2,
    shard_bytes=1500,
    broadcast_terms=5,
)
TRAINING_TEXTS = [f"{generate_text(n, 30, vocabulary=12)} new york" for n in range(60)]
END_TOKEN = None


@pytest.fixture(scope="module")
def model():
    return fit_pitman_yor(make_documents_df(TRAINING_TEXTS), MULTI_SHARD_CONFIG)


def collect_scores(texts, model):
    return [
        score
        for _, score in collect_sorted_rows(
            score_texts(make_documents_df(texts), model), "doc_id", "score"
        )
    ]


def expected_unigram_stats(text, counts):
    tokens = [*words(text), END_TOKEN]
    total = counts.total() + len(counts) + 1
    base_score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, rel=1e-9),
    )


def test_stirling_numbers_match_summed_seating_weights():
    weights = Counter({(1,): 1.0})
    for _ in range(5):
        prev_weights, weights = weights, Counter()
        for tables, weight in prev_weights.items():
            weights[(*tables, 1)] += weight
            for index, size in enumerate(tables):
                weights[(*tables[:index], size + 1, *tables[index + 1 :])] += weight * (
                    size - 0.3
                )
    expected = [
        sum(weight for tables, weight in weights.items() if len(tables) == count)
        for count in range(7)
    ]
    assert np.exp(log_stirling_numbers(6, 0.3)[6]) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("customers", "spread_error"),
    [(2, 0.03), (30, 0.03), (256, 0.03), (257, 0.4), (2000, 0.4)],
)
@pytest.mark.parametrize("weight", [0.01, 3, 80, 5000])
@pytest.mark.parametrize("discount", [0.5, 0.9])
def test_sampled_table_counts_follow_conditional_distribution(
    customers, spread_error, weight, discount
):
    counts = np.arange(customers + 1)
    log_weights = log_stirling_numbers(customers, discount)[
        customers
    ] + counts * math.log(weight)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ counts
    samples = draw_tables(
        np.full(20_000, customers),
        np.full(20_000, weight),
        discount,
        np.random.default_rng(1),
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(pmf @ (counts - mean) ** 2), rel=spread_error, abs=0.02
    )


def test_scores_match_closed_form_when_seating_is_deterministic():
    config = SamplingConfig(0.8, 2.0, 0.5, 3.0, burn_in=0, samples=1)
    p_unknown = (3 + 0.5 * 3) / (3 + 3) / 4
    p_known = (1 - 0.5) / (3 + 3) + p_unknown
    backoff = (2 + 0.8) / (2 + 1)
    p_seen_bigram = (1 - 0.8) / (2 + 1) + backoff * p_known
    expected = [
        p_seen_bigram**3,
        (backoff * p_known) ** 3,
        backoff * p_unknown * p_known,
    ]
    assert collect_scores(
        ["A b", "b a", "c"], fit_pitman_yor(make_documents_df(["a b"]), config)
    ) == pytest.approx(np.log10(expected))


def test_text_probabilities_sum_to_one(model):
    """Recover the Markov chain from texts of up to two words, then sum longer texts with a matrix geometric series."""
    vocabulary = [*{word for text in TRAINING_TEXTS for word in words(text)}, "unknown"]
    pairs = [" ".join(pair) for pair in itertools.product(vocabulary, repeat=2)]
    [p_empty], p_one_word, p_two_words = np.split(
        10 ** np.array(collect_scores(["", *vocabulary, *pairs], model)),
        [1, 1 + len(vocabulary)],
    )
    extension_ratios = p_two_words.reshape(len(vocabulary), -1) / p_one_word[:, None]
    assert p_empty + (
        p_one_word @ np.linalg.inv(np.eye(len(vocabulary)) - extension_ratios)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_seen_word_order_scores_higher_than_reversed(model):
    seen_score, reversed_score = collect_scores(["t new york", "t york new"], model)
    assert seen_score > reversed_score + 2


def test_scores_are_independent_of_partitioning_and_broadcast_size(model):
    texts = [*TRAINING_TEXTS[:5], generate_text(99, 40)]
    broadcast_config = SamplingConfig(
        **vars(MULTI_SHARD_CONFIG) | {"broadcast_terms": 10**6}
    )
    broadcast_model = fit_pitman_yor(
        make_documents_df(reversed(TRAINING_TEXTS)).repartition(3), broadcast_config
    )
    assert collect_scores(texts, broadcast_model) == pytest.approx(
        collect_scores(texts, model), rel=1e-12
    )


def test_scores_every_edge_case_row(model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*words(text), END_TOKEN]
    )
    rows = [*make_edge_case_rows(), (4, "another text with the id of t", None, None)]
    scored_df = score_texts(
        add_conflicting_columns(make_df(rows, DOCUMENTS_SCHEMA), "score", "terms"),
        model,
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], len(words(row[1])))
    )
    actual = collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "perplexity"
    )
    assert [row[:4] for row in actual] == [
        (doc_id, *expected_unigram_stats(text, counts))
        for doc_id, text, *_ in sorted_rows
    ]
    assert all(1 < perplexity < math.inf for *_, perplexity in actual)


def test_handles_empty_training_and_scoring_input():
    model = fit_pitman_yor(make_documents_df([]), SamplingConfig(burn_in=0, samples=1))
    assert collect_sorted_rows(score_texts(make_documents_df(["any text"]), model)) == [
        (0, 3, 0, 0.0, 1.0, 0.0)
    ]
    assert score_texts(make_documents_df([]), model).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small):
    texts = load_sample_texts(small)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in [*words(text), END_TOKEN]
    )
    rows = queries.perplexity_scores(spark, small).collect()
    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert {row.train_tokens for row in rows} == {counts.total()}
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_stats(
            texts[row.doc_id], counts
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
