"""Tests for quality metrics (checked against a pure Python reference) and per-host boilerplate removal."""

import random
from collections import Counter

import duckdb

from twintape.llm import queries
from twintape.llm.plain_sql import QUALITY_VERDICTS
from twintape.llm.quality import (
    BoilerplateLimits,
    apply_quality_rules,
    add_quality_metrics,
    remove_boilerplate,
)

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_metrics(text):
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_document_results_match_standalone_sql(spark, small):
    expected = (
        duckdb.read_parquet(f"{small}/documents.parquet")
        .query("documents", QUALITY_VERDICTS)
        .to_arrow_table()
    )
    assert_same_rows(queries.quality_verdicts(spark, small), expected)


def test_metrics_match_brute_force_on_edge_case_and_random_texts():
    rng = random.Random(4)
    fragments = ["a", "A", "ab", "#é", " ", " ", " ", "\n", "\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    rows = make_edge_case_rows() + [
        (100 + n, text, None, None) for n, text in enumerate(texts)
    ]
    docs = add_conflicting_columns(
        make_df(rows, DOCUMENTS_SCHEMA),
        *METRIC_COLUMNS,
        "kept",
        "host",
        "line",
        "chars",
        "clean_text",
    )
    actual = apply_quality_rules(docs).collect()
    assert len(actual) == len(rows)
    assert all(
        tuple(row[name] for name in METRIC_COLUMNS) == brute_force_metrics(row.text)
        and row.host == "clash"
        for row in actual
    )


def test_base_rules_fail_just_past_thresholds():
    unique_words = [f"w{n}" for n in range(50)]
    token_lists = [
        unique_words,
        unique_words[:49],
        unique_words[:25] + ["x"] * 25,
        unique_words[:24] + ["x"] * 26,
    ]
    metrics_df = add_quality_metrics(
        make_documents_df(" ".join(tokens) for tokens in token_lists)
    )
    assert collect_sorted_rows(metrics_df, "doc_id", "base_failed") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_removes_lines_only_when_repeated_within_same_host():
    rows = [
        (
            n,
            f"{generate_text(n, 30)}\n\n© {2000 + n} All Rights  Reserved{'!' * n}\n--",
            None,
            "busy",
        )
        for n in range(4)
    ]
    rows += [
        (
            4,
            "ALL RIGHTS reserved?\n(1999) all rights reserved\n5 all rights reserved",
            None,
            "busy",
        )
    ]
    rows += [(5 + n, "© 2020 All Rights Reserved", None, None) for n in range(3)] * 2
    cleaned_df = remove_boilerplate(
        make_df(rows, DOCUMENTS_SCHEMA),
        limits=BoilerplateLimits(max_documents=3, max_share=1),
    )
    assert collect_sorted_rows(
        cleaned_df.distinct(), "doc_id", "clean_text", "n_removed_lines", "depleted"
    ) == [
        *((n, f"{generate_text(n, 30)}\n\n--", 1, False) for n in range(4)),
        (4, "ALL RIGHTS reserved?", 2, True),
        *((5 + n, "© 2020 All Rights Reserved", 0, False) for n in range(3)),
    ]


def test_small_host_uses_share_threshold_and_drops_mostly_boilerplate_documents():
    footer = generate_text(0, 60)
    texts = [
        f"{generate_text(1, 200)}\n{footer}",
        f"{generate_text(2, 10)}\n{footer}",
        footer,
        generate_text(3, 60),
    ]
    result_df = apply_quality_rules(make_documents_df(texts, source="small"))
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_uses_no_python_udfs_and_handles_empty_input(capsys):
    apply_quality_rules(make_documents_df(["text"])).explain()
    assert "Python" not in capsys.readouterr().out
    assert apply_quality_rules(make_documents_df([])).collect() == []
