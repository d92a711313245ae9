"""Tests for language identification by cross-parsing."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from twintape.llm import queries
from twintape.llm.language import (
    _count_phrases,
    _lowest_digests,
    _build_transition_table,
    fit_languages,
    identify_language,
    filter_by_language,
)
from twintape.llm.tables import read_documents
from twintape.storage.scratch import ScratchTables

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

ENGLISH = "the weather was fine and the children played in the garden"
GERMAN = "das Wetter war schön und die Kinder spielten im Garten"
RUSSIAN = "погода была хорошая и дети играли в саду"


@pytest.fixture(scope="module")
def model():
    examples = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        ("other", None),
        ("12", "xx"),
    ]
    rows = [
        (doc_id, text, lang, None)
        for doc_id, (text, lang) in enumerate([*examples, (None, "yy")])
    ]
    return fit_languages(
        add_conflicting_columns(make_df(rows, DOCUMENTS_SCHEMA), "place")
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=40))
def test_automaton_phrase_count_matches_substring_search(sample, text):
    num_phrases, suffix = 0, text
    while suffix:
        match_length = max(
            (
                length
                for length in range(1, len(suffix) + 1)
                if suffix[:length] in sample
            ),
            default=1,
        )
        num_phrases, suffix = num_phrases + 1, suffix[match_length:]
    block = np.frombuffer(text.encode().ljust(45, b"\xff"), np.uint8)[:, None]
    assert _count_phrases(
        block, *_build_transition_table(np.frombuffer(sample.encode(), np.uint8))
    ).tolist() == [num_phrases]


def test_selects_lowest_digests_per_language():
    digests_by_lang = {
        "busy": np.random.default_rng(1).integers(-(2**63), 2**63, 3000).tolist(),
        "rare": [-(2**63), -1, 0, 2**63 - 1],
        "bunched": list(range(100, 160)),
    }
    rows = [
        (lang, digest)
        for lang, digests in digests_by_lang.items()
        for digest in digests * 2
    ]
    with ScratchTables() as scratch:
        actual = collect_sorted_rows(
            _lowest_digests(make_df(rows, "lang string, digest bigint"), 25, scratch)
        )
    assert sorted(actual) == sorted(
        (digest,)
        for digests in digests_by_lang.values()
        for digest in sorted(digests)[:25]
    )


def test_predicts_language_of_held_out_documents(spark, small):
    predictions = (
        queries.language_guesses(spark, small)
        .join(read_documents(spark, small), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_prediction_uses_full_text(model):
    texts = [
        "THE CHILDREN!",
        "Die Kinder",
        "ДЕТИ ИГРАЛИ",
        f"{ENGLISH} " * 200 + f"{GERMAN} " * 3000,
    ]
    predictions = collect_sorted_rows(
        identify_language(make_documents_df(texts), model), "doc_id", "lang_pred"
    )
    assert [lang for _, lang in predictions] == ["en", "de", "ru", "de"]


def test_drops_texts_without_letters_or_in_unknown_script(model):
    filtered_df = filter_by_language(
        make_documents_df([None, "", "12 + 3 = ٣", "你好，世界", GERMAN]), model
    )
    assert collect_sorted_rows(filtered_df) == [(4, GERMAN, None, None)]


def test_returns_prediction_for_every_edge_case_row(model):
    predictions = identify_language(
        add_conflicting_columns(
            make_df(make_edge_case_rows(), DOCUMENTS_SCHEMA), "score", "lang_pred"
        ),
        model,
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in ("de", "en", "ru") and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_breaks_ties_alphabetically():
    tied_model = fit_languages(
        make_df([(1, ENGLISH, "b", None), (2, ENGLISH, "a", None)], DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(
        identify_language(make_documents_df([ENGLISH]), tied_model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_predicts_undetermined_without_training_data():
    model = fit_languages(make_documents_df([]))
    assert collect_sorted_rows(
        identify_language(make_documents_df([ENGLISH]), model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert identify_language(make_documents_df([]), model).collect() == []
