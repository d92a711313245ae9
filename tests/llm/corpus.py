"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \x0b\x0c\r",
    "x",
    "12 34 !?",
    "Same words, same words.",
    "Same words, same words.",
    "naïve Straße É 你好，世界 🙂\x00 end\x1c ",
    "w" * 3000,
]


def make_documents_df(
    texts: Iterable[str | None], lang: str | None = None, source: str | None = None
) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a very long text, a duplicate row and an all-null row."""
    rows = [
        (doc_id, text, "en", "a")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)])
    ]
    return [*rows, rows[6], (None, None, None, None)]


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output columns (`names`) and with common intermediate columns."""
    intermediate_names = (
        "row",
        "key",
        "digest",
        "size",
        "count",
        "shard",
        "group",
        "root",
        "seed",
        "position",
        "a.b",
    )
    return docs.withColumns(
        {name: F.lit("clash") for name in (*intermediate_names, *names)}
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of short random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(
        str(int(vocabulary ** rng.random())).translate(digits_to_letters)
        for _ in range(num_words)
    )


def words(text: str | None, lower: bool = True) -> list[str]:
    """Split `text` on ASCII whitespace. If `lower` is set, lowercase A-Z only."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by `doc_id`."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def brute_force_components(sets: dict[int, set], threshold_pct: int) -> dict[int, int]:
    """Compute the connected components of the Jaccard similarity graph by comparing all pairs."""
    roots = {doc_id: doc_id for doc_id in sets}
    for left_id, left_set in sets.items():
        for right_id, right_set in sets.items():
            if left_id < right_id and roots[left_id] != roots[right_id] and left_set:
                overlap = len(left_set & right_set)
                if 100 * overlap >= threshold_pct * (
                    len(left_set) + len(right_set) - overlap
                ):
                    low, high = sorted((roots[left_id], roots[right_id]))
                    roots = {
                        doc_id: low if root == high else root
                        for doc_id, root in roots.items()
                    }
    return roots
