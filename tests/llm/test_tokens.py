"""Tests for token counting and sequence packing, using the tokenizers library as the reference."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from twintape.llm import queries
from twintape.llm.packing import (
    PackingConfig,
    _build_balanced_steps,
    _pack,
    explode_pieces,
    pack_documents,
)
from twintape.llm.tokens import (
    BYTE_BPE,
    CachingEncoder,
    count_tokens,
    resolve_tokenizer_path,
)

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    *" " * 4,
    *"\n\n\t\r\x0b\x1c\x85  　'''.<1²٣éß你🙂́\x00",
    "s",
    "ll",
    "re",
    "The",
    "word",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_matches_reference_on_random_edge_case_text(
    spark, path, ids_of, monkeypatch
):
    monkeypatch.setattr("twintape.llm.tokens._CACHE_ENTRIES", 100)
    encoder = CachingEncoder(spark, path)
    rng = random.Random(1)
    for fragments in (FRAGMENTS, FRAGMENTS, [*FRAGMENTS, "<|endoftext|>"]):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
            ids_of(text) for text in texts
        ]


def test_plain_words_are_tokenized_directly_by_model_and_cached(
    spark, path, ids_of, monkeypatch
):
    encoder = CachingEncoder(spark, path)
    tokenizer = Mock(wraps=Tokenizer.from_file(path))
    monkeypatch.setattr(encoder, "_tokenizer", lambda: tokenizer)
    text = "Grüße from 1999, from 你好 it's"
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    assert [call.args for call in tokenizer.encode.call_args_list] == [("'s",)]
    assert tokenizer.model.tokenize.call_count == 6


@pytest.mark.parametrize("entries", [1, 8, 1000])
def test_encoder_handles_cache_collisions_and_overflow(
    spark, path, ids_of, monkeypatch, entries
):
    monkeypatch.setattr("twintape.llm.tokens._CACHE_ENTRIES", entries)
    encoder = CachingEncoder(spark, path)
    phrases = map(
        " ".join, product(["the", "qzxv", "погода", "12345", "don't"], repeat=3)
    )
    for text in ["", "".join(map(chr, range(0x3100))), *phrases]:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        CachingEncoder(spark, resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_token_counts_match_reference(spark, small, ids_of):
    counts = {
        doc_id: (len(text.encode()), len(ids_of(text)))
        for doc_id, text in load_sample_texts(small).items()
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 512)
        for doc_id, (n_bytes, n_tokens) in sorted(counts.items())
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small)) == expected


@pytest.mark.parametrize("entries", [0, 20, 100_000])
def test_edge_case_token_counts_match_reference_for_any_lookup_table_size(
    path, ids_of, entries
):
    docs = add_conflicting_columns(
        make_df(make_edge_case_rows(), DOCUMENTS_SCHEMA), "n_tokens"
    )
    actual = count_tokens(docs, path, table_entries=entries).collect()
    assert [row.n_tokens for row in actual] == [
        len(ids_of(text)) for _, text, *_ in make_edge_case_rows()
    ]


def test_count_tokens_does_not_shuffle(path, capsys):
    count_tokens(make_documents_df(["one", "two"]), path).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input_returns_no_counts_or_sequences(path):
    assert count_tokens(make_documents_df([]), path).collect() == []
    assert pack_documents(make_documents_df([]), path).collect() == []


def test_packed_pieces_cover_documents_and_fill_sequences(spark, small, ids_of):
    pieces = queries.packed_pieces(spark, small).toPandas()
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in load_sample_texts(small).items()
    }
    for piece in pieces.itertuples():
        ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        sorted_pieces = pieces.sort_values([group_col, offset_col])
        assert (
            sorted_pieces.groupby(group_col).length.cumsum() - sorted_pieces.length
            == sorted_pieces[offset_col]
        ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }

    sequences = (
        pieces.groupby(["sequence_id", "tier", "step"]).length.sum().reset_index()
    )
    assert (
        set(sequences.tier) == {256, 512, 1024}
        and (sequences.length <= sequences.tier).all()
    )
    assert (sequences.length < sequences.tier).sum() <= 1
    assert (sequences.groupby("step").tier.nunique() == 1).all()
    assert sequences.groupby("step").tier.sum().max() == PackingConfig().step_tokens


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(
    path, ids_of
):
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, n), None, None) for n in range(80)
    ]
    docs = add_conflicting_columns(make_df(rows, DOCUMENTS_SCHEMA), "ids")
    config = PackingConfig((8, 32), 64, end_id=50256, group_bytes=50_000)
    pieces = explode_pieces(pack_documents(docs, path, config))
    assert collect_sorted_rows(pieces) == collect_sorted_rows(
        explode_pieces(pack_documents(docs.repartition(3), path, config))
    )
    actual = Counter(
        (piece.doc_id, position, token)
        for piece in pieces.collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    ids_with_eos = ((doc_id, [*ids_of(text), 50256]) for doc_id, text, *_ in rows)
    assert actual == Counter(
        (doc_id, position, token)
        for doc_id, ids in ids_with_eos
        for position, token in enumerate(ids)
    )


def test_packing_fills_gaps_with_whole_documents_before_splitting():
    sequences = [
        (tier, [piece.length for piece in pieces])
        for tier, pieces in _pack([21, 11, 12, 3, 3, 2], (4, 16))
    ]
    assert sequences == [(16, [16]), (16, [12, 3, 1]), (16, [11, 5]), (4, [3, 1])]


def test_steps_group_sequences_by_attention_cost():
    lengths = [16, 8, 8, 16, 8, 8]
    costs = defaultdict(set)
    for step_index, step in enumerate(_build_balanced_steps(_pack(lengths, (16,)), 32)):
        costs[step_index] |= {
            sum(piece.length**2 for piece in sequence.pieces) for sequence in step
        }
    assert costs == {0: {128}, 1: {256}}
