"""Per-document quality metrics and per-host boilerplate removal, using built-in Spark functions.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.llm.text import sanitise_text
from twintape.storage.scratch import ScratchTables, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class BoilerplateLimits:
    """Thresholds for detecting boilerplate lines and documents that are mostly boilerplate.

    Attributes:
        max_documents: remove a line that appears in more than this many documents of one host.
        max_share: also remove a line that appears in more than this fraction of them, which matters for small hosts.
        tolerated_documents: always keep a line that appears in at most this many documents of the host.
        max_loss: flag a document as `depleted` if more than this fraction of its characters is removed.
    """

    max_documents: int = 10
    max_share: float = 0.3
    tolerated_documents: int = 2
    max_loss: float = 0.5


def add_quality_metrics(
    docs: DataFrame, *, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add per-document quality metrics without a shuffle. All counts are 0 for a null or empty text.

    The metrics are `n_words`; `word_chars`, the code points in words; `n_symbols`, the occurrences of `#*$%&|<>`;
    `n_dup_lines`, the non-blank lines that duplicate an earlier line; and `n_repeat_words`, the words covered by any
    trigram that occurs more than once. `base_failed` is true if the text has fewer than `min_words` words, or if more
    than `max_repeat_percent` of them are in repeated trigrams.
    """
    text = sanitise_text()
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def compute_word_metrics(words: Column) -> Column:
        return F.array(
            F.size(words),
            F.length(F.concat_ws("", words)),
            _count_repeated_words(words),
        )

    # Compute the three word metrics as one temporary array column so that the text is tokenised only once.
    word_metrics = F.col("n_words")
    counts = {
        "n_words": word_metrics[0],
        "word_chars": word_metrics[1],
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _bind_once(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": word_metrics[2],
    }
    with_metrics = docs.withColumn(
        "n_words",
        _bind_once(
            F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), compute_word_metrics
        ),
    )
    with_metrics = with_metrics.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return with_metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def remove_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateLimits = BoilerplateLimits(),
) -> DataFrame:
    """Add `clean_text`, which omits lines that appear in too many documents with the same `host_col` value.

    Lines are compared after lowercasing, stripping non-alphanumeric characters and replacing each number with 0.
    Lines with no letters or numbers are always kept. Documents are counted by distinct `doc_id`, so duplicate rows
    count once. Null is treated as a single value for both host and id.

    Also adds `n_removed_lines`, `removed_chars`, and `depleted`, which is true if the removed fraction exceeds
    `limits.max_loss`. Nothing is removed from a null or empty text. Lines are shuffled only as hashes, and the texts
    are shuffled only if `clean_text` or `text` is used downstream.
    """
    output_cols = ("clean_text", "n_removed_lines", "removed_chars", "depleted")
    keyed_docs = docs.drop(*output_cols).select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id").alias("document"),
        F.xxhash64(host_col).alias("host"),
        sanitise_text().alias("text"),
    )
    keyed_docs = keyed_docs.withColumns(
        {"version": F.xxhash64("host", "text"), "chars": F.length("text")}
    )
    with ScratchTables() as scratch:
        lines = scratch.store(_hash_lines(keyed_docs))
        boilerplate = scratch.store(
            _find_frequent_lines(lines, keyed_docs, limits, scratch)
        )
        removed_lines = lines.join(boilerplate, "line", "left_semi").select(
            "document", "version", "number", "chars"
        )
        removals_by_doc = materialize(
            removed_lines.distinct()
            .groupBy("document", "version")
            .agg(
                F.collect_list("number").alias("numbers"), F.sum("chars").alias("lost")
            )
        )
    line_numbers = F.coalesce("numbers", F.array())
    removed_chars = F.coalesce("lost", F.lit(0))
    output_exprs = (
        _remove_lines(F.col("text"), line_numbers),
        F.size(line_numbers).cast("bigint"),
        removed_chars,
        removed_chars > limits.max_loss * F.col("chars"),
    )
    joined = keyed_docs.join(removals_by_doc, ["document", "version"], "left")
    return joined.select(
        "row.*",
        *(
            expr.alias(name)
            for name, expr in zip(output_cols, output_exprs, strict=True)
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateLimits = BoilerplateLimits(),
) -> DataFrame:
    """Add the columns from `add_quality_metrics` and `remove_boilerplate`, plus a `kept` flag.

    `kept` is true for documents that are neither `base_failed` nor `depleted`.
    """
    annotated = remove_boilerplate(add_quality_metrics(docs), host_col, limits)
    return annotated.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Spark sorts numbers much faster than strings, so a first pass sorts
    truncated hashes, with each n-gram's position in the low bits, to find the few candidates to compare as strings.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_WINDOW_WORDS)]

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def keep_duplicates(sorted_values: Column) -> Column:
            def is_duplicate(value: Column, index: Column) -> Column:
                return (key(value) == key(F.get(sorted_values, index - 1))) | (
                    key(value) == key(F.get(sorted_values, index + 1))
                )

            return F.filter(sorted_values, is_duplicate)

        return _bind_once(F.sort_array(values), keep_duplicates)

    last_words = F.slice(words, _WINDOW_WORDS, F.size(words))
    packed_hashes = F.transform(
        last_words,
        lambda _, pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), _POSITION_BITS) + pos,
    )
    candidates = find_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    positions = F.transform(
        candidates,
        lambda packed: packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"),
    )
    ngrams = F.transform(
        positions,
        lambda pos: F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("at")
        ),
    )
    repeated = find_duplicates(ngrams, lambda ngram: ngram["words"])
    covered_positions = F.transform(
        repeated,
        lambda ngram: F.array(
            *(ngram["at"] + offset for offset in range(_WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per line containing a letter or number. `line` is a hash of the host and the normalised line."""
    lines = keyed_docs.select(
        "document",
        "version",
        "host",
        F.posexplode(F.split("text", "\n")).alias("number", "text"),
    )
    # Removing spaces first and listing a-z explicitly avoids most regex matches and Unicode lookups.
    alphanumeric = F.regexp_replace(
        F.replace("text", F.lit(" ")), r"[^a-z\p{L}\p{N}]+", ""
    )
    normalised = F.lower(F.regexp_replace(alphanumeric, r"\p{N}+", "0"))
    line_hash = F.xxhash64("host", normalised).alias("line")
    line_length = F.length("text").alias("chars")
    has_content = F.col("text").rlike(r"[\p{L}\p{N}]")
    return lines.filter(has_content).select(
        "document", "version", "host", "number", line_length, line_hash
    )


def _find_frequent_lines(
    lines: DataFrame,
    keyed_docs: DataFrame,
    limits: BoilerplateLimits,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the hashes of lines whose document frequency within a host exceeds `limits`.

    The distinct count includes the document id in its first shuffle key, which spreads out hot lines and hosts.
    """
    doc_count = F.count_distinct("document")
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    # Materialise both sides so that Spark knows their sizes and can split the join if it is skewed towards one host.
    repeated_lines = scratch.store(
        line_counts.filter(F.col("documents") > limits.tolerated_documents)
    )
    threshold = F.least(F.lit(limits.max_documents), limits.max_share * doc_count)
    host_thresholds = scratch.store(
        keyed_docs.groupBy("host").agg(threshold.alias("allowed"))
    )
    return (
        repeated_lines.join(host_thresholds, "host")
        .filter("documents > allowed")
        .select("line")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return _bind_once(F.split(text, "\n"), join_remaining_lines)
