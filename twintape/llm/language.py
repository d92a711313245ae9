"""Language identification by cross-parsing.

A text is greedily split into the longest phrases that occur in each language's sample. The phrase count,
multiplied by the bits needed to encode a phrase, estimates the text's cross-entropy (Ziv and Merhav, "A Measure of
Relative Entropy between Individual Sequences", 1993). The prediction is the language with the lowest estimate.

Each sample is compiled into a suffix automaton, which finds the longest matches in one transition per byte. Texts are
normalised to lower-case words separated by single spaces, then parsed in vectorised blocks of 1024 bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.llm.arrays import sizes_to_offsets, row_sums
from twintape.llm.text import (
    SPACE,
    split_on_whitespace_and_punctuation,
    map_texts,
    sanitise_text,
)
from twintape.operators.ranking import get_top_n_per_key
from twintape.storage.scratch import ScratchTables, broadcast_if_small

UNDETERMINED = "und"

_BLOCK_BYTES = 1024
# This byte never occurs in valid UTF-8, so it is safe for padding a text's last block.
_PADDING_BYTE = 0xFF
# An automaton uses about 300 bytes per sample byte, so this limit corresponds to about 1 GB per worker.
_MAX_SAMPLE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model backed by a broadcast of per-language `samples`, sorted by language name.

    The automata are hundreds of times larger than the samples, so each Python worker builds its own and caches them
    across tasks in its copy of the broadcast value.
    """

    shared: Broadcast

    def guess(self, text: Column | str = "text") -> Column:
        """Predict each text's language as a struct of `lang_pred` and `score`; see `identify_language`."""
        return map_texts(
            lambda texts: _predict_languages(texts, self._automata()),
            "lang_pred string, score double",
            text,
        )

    def _automata(self) -> list[tuple]:
        cache = self.shared.value
        if "automata" not in cache:
            samples = (
                (lang, np.frombuffer(sample, np.uint8))
                for lang, sample in cache["samples"]
            )
            cache["automata"] = [
                (lang, len(sample), *_build_transition_table(sample))
                for lang, sample in samples
            ]
        return cache["automata"]


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, its confidence from 0 to 1 relative to the other languages, without a shuffle.

    Ties are broken by language name. Texts that are null or contain no letters get `und` and a score of 0, as do
    all texts if the model has no languages.
    """
    prediction = model.guess()
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows in one of the model's languages with a confidence of at least `min_score`. Adds no columns."""
    prediction = model.guess()
    return docs_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def fit_languages(
    docs_df: DataFrame, *, documents: int = 500, sample_bytes: int = 1 << 16
) -> LanguageModel:
    """Fit a model on the texts that have a non-null `lang` label and contain at least one letter.

    Each language's sample has at most `sample_bytes`, taken evenly from up to `documents` texts selected by hash.
    Raises ValueError if the samples exceed 4 MB in total, because every worker must hold their automata in memory.
    """

    def build_sample(group: pa.Table) -> pa.Table:
        sample = _sample_text_bytes(
            group.sort_by("digest")["text"].combine_chunks().unique(), sample_bytes
        )
        return pa.table({"lang": group["lang"][:1], "sample": [sample.tobytes()]})

    labelled_df = docs_df.select("lang", sanitise_text().alias("text")).withColumn(
        "digest", F.xxhash64("lang", "text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    with ScratchTables() as scratch:
        sampled_digests_df = _lowest_digests(labelled_df, documents, scratch)
        texts_df = labelled_df.join(
            broadcast_if_small(sampled_digests_df), "digest", "left_semi"
        ).distinct()
        samples_df = scratch.store(
            texts_df.groupBy("lang").applyInArrow(
                build_sample, "lang string, sample binary"
            )
        )
        if (
            samples_df.agg(F.sum(F.octet_length("sample"))).first()[0] or 0
        ) > _MAX_SAMPLE_BYTES:
            raise ValueError(
                "the automata of so many languages would be too large; lower sample_bytes"
            )
        samples = sorted((lang, bytes(sample)) for lang, sample in samples_df.collect())
    return LanguageModel(
        docs_df.sparkSession.sparkContext.broadcast({"samples": samples})
    )


def _lowest_digests(
    labelled_df: DataFrame, n: int, scratch: ScratchTables
) -> DataFrame:
    """Return the `n` smallest distinct digests for each language.

    Digests are bucketed by the bit length of their offset from the minimum bigint. Each bucket is about as large as
    all lower buckets combined, so only about `2 * n` digests per language need ranking, regardless of its size.
    """
    bit_length = F.length(F.bin(F.col("digest").bitwiseXOR(-1 << 63)))
    digests_df = scratch.store(
        labelled_df.select("lang", "digest").distinct().withColumn("bits", bit_length)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("bits")
    ) - F.col("count")
    bucket_counts_df = (
        digests_df.groupBy("lang", "bits")
        .count()
        .withColumn("shorter", preceding_count)
    )
    candidate_buckets_df = scratch.store(
        bucket_counts_df.filter(F.col("shorter") < n).select("lang", "bits")
    )
    candidates_df = digests_df.join(
        broadcast_if_small(candidate_buckets_df), ["lang", "bits"], "left_semi"
    )
    return scratch.store(
        get_top_n_per_key(
            candidates_df, ["lang"], [F.col("digest")], n, "place"
        ).select("digest")
    )


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged byte array in which each word is followed by a single space."""
    words = split_on_whitespace_and_punctuation(texts)
    keep_mask = words.data != SPACE
    keep_mask[words.ends] = True
    return (
        words.data[keep_mask],
        sizes_to_offsets(words.ends - words.starts + 1)[words.offsets],
    )


def _sample_text_bytes(texts: pa.Array, byte_budget: int) -> np.ndarray:
    """Sample the middle of each text, up to `byte_budget` bytes in total. Unused budget goes to longer texts."""
    data, offsets = _encode_texts(texts)
    excerpts = []
    for text in sorted(np.split(data, offsets[1:-1]), key=len):
        length = min(len(text), byte_budget // (len(texts) - len(excerpts)))
        start = (len(text) - length) // 2
        excerpts.append(text[start : start + length])
        byte_budget -= length
    return np.concatenate(excerpts)


def _build_suffix_automaton(symbols: list[int], alphabet_size: int) -> np.ndarray:
    """Build a state-by-symbol table (0 = no transition) accepting exactly the substrings of `symbols` from state 0."""
    # Each symbol adds at most two states. Rows that are never written use no physical memory.
    table = np.zeros((2 * len(symbols) + 1, alphabet_size), np.int32)
    transitions, suffix_links, depths = map(
        memoryview, (table, *np.zeros((2, len(table)), np.int32))
    )
    suffix_links[0], last, num_states = -1, 0, 1
    for symbol in symbols:
        state = last
        last = num_states
        num_states = num_states + 1
        depths[last] = depths[state] + 1
        while state >= 0 and not transitions[state, symbol]:
            transitions[state, symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state, symbol]
        if depths[target] > depths[state] + 1:
            clone, num_states = num_states, num_states + 1
            table[clone], suffix_links[clone], depths[clone] = (
                table[target],
                suffix_links[target],
                depths[state] + 1,
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state, symbol] == target:
                transitions[state, symbol] = clone
                state = suffix_links[state]
    return table[:num_states]


def _build_transition_table(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compile the sample's suffix automaton into a transition table that starts a new phrase on each mismatch.

    Returns the byte-to-column mapping and the table flattened in row-major order. Each entry is twice the offset of
    the target row, plus 1 if the byte starts a phrase. Row 0 is the initial state, with no match in progress.
    """
    alphabet, symbols = np.unique(sample, return_inverse=True)
    unknown_column = len(alphabet)
    padding_column = len(alphabet) + 1
    num_columns = len(alphabet) + 2
    byte_to_column = np.full(256, unknown_column, np.uint8)
    byte_to_column[alphabet] = np.arange(len(alphabet))
    byte_to_column[_PADDING_BYTE] = padding_column

    transitions = _build_suffix_automaton(symbols.tolist(), num_columns)
    transitions *= 2 * num_columns
    transitions[0] += 1
    np.copyto(transitions, transitions[0].copy(), where=transitions == 0)
    transitions[:, padding_column] = 2 * num_columns * np.arange(len(transitions))
    return byte_to_column, transitions.reshape(-1)


def _count_phrases(
    blocks: np.ndarray, byte_to_column: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Count the phrases in each column of `blocks`."""
    entries, phrase_counts = np.zeros((2, blocks.shape[1]), np.int32)
    for symbols in blocks:
        entries = transitions.take((entries >> 1) + byte_to_column.take(symbols))
        phrase_counts += entries & 1
    return phrase_counts


def _predict_languages(texts: pa.Array, automata: list[tuple]) -> pa.Array:
    labels = np.array([UNDETERMINED, *(lang for lang, *_ in automata)], object)
    label_indices = np.zeros(len(texts), int)
    scores = np.zeros(len(texts))
    if automata:
        data, offsets = _encode_texts(texts)
        lengths = np.diff(offsets)
        block_offsets = sizes_to_offsets(-(-lengths // _BLOCK_BYTES))
        blocks = np.full(block_offsets[-1] * _BLOCK_BYTES, _PADDING_BYTE, np.uint8)
        run_lengths = np.column_stack([lengths, -lengths % _BLOCK_BYTES]).reshape(-1)
        blocks[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = data
        blocks = blocks.reshape(-1, _BLOCK_BYTES).T.copy()
        # Each phrase is coded as a sample offset or a literal byte, which makes costs comparable across sample sizes.
        bits = np.array(
            [
                row_sums(
                    _count_phrases(blocks, byte_to_column, transitions), block_offsets
                )
                * np.log2(sample_length + 256)
                for _, sample_length, byte_to_column, transitions in automata
            ]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = (bits.argmin(axis=0) + 1) * has_letter
        # Normalise by sqrt(length), the rate at which random differences between languages grow.
        scores = has_letter / np.exp2(
            (bits.min(axis=0) - bits) / np.sqrt(np.maximum(lengths, 1))
        ).sum(axis=0)
    return pa.StructArray.from_arrays(
        [pa.array(labels[label_indices], pa.string()), scores], ["lang_pred", "score"]
    )
