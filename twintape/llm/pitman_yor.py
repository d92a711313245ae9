"""Fit a hierarchical Pitman-Yor bigram language model (Teh, 2006) on a full corpus and score texts with it.

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the tokens
that follow it. Each table contributes one customer to a shared parent restaurant, whose base distribution is uniform
over the vocabulary plus one unknown word. A boundary token ends each text and is the context of its first word.

Table counts are sampled with blocked Gibbs sweeps. Given a sample of the parent distribution and one gamma variable
per restaurant, all bigrams (dishes) are independent, so they are sharded by bigram hash and frequent contexts cause
no skew. Each sweep resamples the context table counts, aggregates them by word, and resamples the parent.
Each restaurant's predictive probabilities are averaged over the sweeps after burn-in.

Words and bigrams are identified by 64-bit hashes and are never pruned. All stored tables are bucketed by shard, so
a sweep shuffles only the messages exchanged between shards.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.llm.arrays import (
    combine_hashes,
    distinct,
    build_hash_index,
    probe_hash_index,
    offsets_to_row_indices,
    row_sums,
)
from twintape.llm.blocks import RecordLayout, hash_to_shard
from twintape.llm.seating import draw_tables
from twintape.llm.text import split_on_whitespace, slice_text_batches, sanitise_text
from twintape.session import setting
from twintape.storage.scratch import ScratchTables, materialize

_BOUNDARY_HASH = 0x5851F42D4C957F2D
_BATCH_BYTES = 4 << 20
# A sweep does little work per shard, so each task processes several shards.
_SHARDS_PER_SWEEP_TASK = 4

_BIGRAMS = RecordLayout(context=np.uint64, word=np.uint64, count=np.int64)
# Each shard stores its distinct words in ascending order. Bigrams reference their context and word by index.
_SHARD_VOCABULARY = RecordLayout(word=np.uint64)
_INDEXED_BIGRAMS = RecordLayout(
    **_SHARD_VOCABULARY.fields,
    context_place=np.int32,
    word_place=np.int32,
    count=np.int64,
)
_SEATING_STATE = RecordLayout(
    **_INDEXED_BIGRAMS.fields, extra_tables=np.int64, mean_tables=np.float32
)
# Every bigram has at least one table. `serves` counts these first tables for a word as context, and `served` as next
# word. `opening` and `share` are the current samples for those two roles. `strength` and `own_share` are the
# posterior means used for prediction.
_WORD_COUNTS = RecordLayout(
    word=np.uint64, count=np.int64, serves=np.int64, served=np.int64
)
_WORD_STATE = RecordLayout(
    **_WORD_COUNTS.fields,
    tables=np.int64,
    opening=np.float32,
    share=np.float32,
    strength=np.float32,
    own_share=np.float32,
)
_TABLE_COUNTS = RecordLayout(word=np.uint64, serves=np.int64, served=np.int64)
_WORD_REQUESTS = RecordLayout(word=np.uint64, sender=np.int32)
_WORD_RESPONSES = RecordLayout(
    sender=np.int32, as_context=np.float32, as_dish=np.float32
)
# The fitted model. Word keys are odd and bigram keys are even. `term` is the key's contribution to a log10 probability.
_TERMS = RecordLayout(key=np.uint64, term=np.float32, count=np.int64)
_LOOKUPS = RecordLayout(key=np.uint64, asker=np.uint64)
_SUMS = RecordLayout(
    owner=np.uint64, terms=np.float64, known=np.int32, log_counts=np.float64
)
_TEXTS = RecordLayout(text=np.uint64, doc_id=np.int64, has_id=np.bool_, tokens=np.int64)


@dataclass(frozen=True)
class SamplingConfig:
    """Priors for the context and parent levels, and Gibbs sampler settings.

    Attributes:
        burn_in, samples: number of initial sweeps to discard, and number of subsequent sweeps to average.
        shard_bytes: bytes of input text per shard, which bounds task memory.
        broadcast_terms: maximum number of frequent words and bigrams to broadcast and score without a shuffle.
    """

    context_discount: float = 0.9
    context_strength: float = 100.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 42
    shard_bytes: int = 10 << 20
    broadcast_terms: int = 1_000_000

    def __post_init__(self) -> None:
        if not (0 < self.context_discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie strictly between 0 and 1")
        if (
            min(self.context_strength, self.parent_strength) <= 0
            or self.burn_in < 0
            or self.samples < 1
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in must not be negative"
            )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted Pitman-Yor bigram model.

    A text's log10 probability is `unknown_term` for each token, plus the terms of its known words and bigrams.
    """

    terms: DataFrame
    frequent_terms: Broadcast
    unknown_term: float
    tokens: int
    vocabulary: int
    shards: int
    shard_bytes: int


class _ParentTotals(NamedTuple):
    """Aggregate counts for the parent restaurant."""

    vocabulary: int
    customers: int
    tables: int


def fit_pitman_yor(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> PitmanYorModel:
    """Fit the model on all tokens in `docs`.

    Each text is split on ASCII whitespace, has A-Z lowercased, and ends with a boundary token. The model depends on
    the texts and `config`, but not on row order or partitioning. For empty input, the model contains only the
    unknown word, with probability 1.
    """
    num_shards = _estimate_text_bytes(docs) // config.shard_bytes + 1
    shard_buckets = (num_shards, "shard")
    task_buckets = (num_shards // _SHARDS_PER_SWEEP_TASK + 1, "shard")
    with ScratchTables() as scratch, _limit_batch_size(docs):
        bigrams = scratch.store(_count_bigrams(docs, num_shards), shard_buckets)
        words = scratch.store(_count_words(bigrams, num_shards), task_buckets)
        num_tokens = _WORD_COUNTS.total(words, "count")
        vocab_size = _WORD_COUNTS.count(words)
        initial_tables = _WORD_COUNTS.total(words, "served")
        parent = _ParentTotals(vocab_size, initial_tables, vocab_size)
        seating = scratch.store(
            _map_shards(bigrams, _init_seating, _SEATING_STATE), task_buckets
        )
        words = scratch.supersede(
            words,
            _resample_parent(words, seating, parent, num_shards, config, sweep=0),
            task_buckets,
        )
        unknown_prob = 0.0
        for sweep in range(1, config.burn_in + config.samples + 1):
            seating = scratch.supersede(
                seating,
                _resample_contexts(seating, words, num_shards, config, sweep),
                task_buckets,
            )
            parent = parent._replace(
                customers=initial_tables + _SEATING_STATE.total(seating, "extra_tables")
            )
            words = scratch.supersede(
                words,
                _resample_parent(words, seating, parent, num_shards, config, sweep),
                task_buckets,
            )
            parent = parent._replace(tables=_WORD_STATE.total(words, "tables"))
            strength = config.parent_strength + config.parent_discount * parent.tables
            unknown_prob += (
                _sweep_weight(config, sweep)
                * strength
                / (config.parent_strength + parent.customers)
            )
        unknown_prob /= vocab_size + 1
        terms = ScratchTables().store(
            _compute_log_terms(
                bigrams, seating, words, unknown_prob, num_shards, config
            ),
            shard_buckets,
        )
        frequent_terms = _broadcast_frequent(
            terms, config.broadcast_terms // num_shards
        )
    return PitmanYorModel(
        terms,
        frequent_terms,
        math.log10(unknown_prob),
        num_tokens,
        vocab_size,
        num_shards,
        config.shard_bytes,
    )


def score_texts(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return one row of scores per input row. A null or empty text is scored as a single boundary token.

    Frequent words and bigrams are scored map-side from a broadcast to avoid shuffling hot keys. The remaining keys
    are sent to their shards, which return one partial sum per text.

    Returns:
        `doc_id`; `n_tokens`; `n_known`, the number of in-vocabulary tokens; `score`, the text's log10 probability;
        `perplexity` per token; and `base_score`, the log10 probability under an add-one smoothed unigram model.
    """
    # Replicate each model shard when scoring far more text than the model was fitted on, to keep task size bounded.
    num_replicas = (
        _estimate_text_bytes(docs) // (2 * model.shards * model.shard_bytes) + 1
    )
    num_shards = model.shards * num_replicas
    frequent_terms = model.frequent_terms

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_keys, hash_index, terms, counts = frequent_terms.value
        for batch in slice_text_batches(batches):
            contexts, words, offsets = _extract_bigrams(batch["text"])
            keys = np.column_stack([words, _bigram_keys(contexts, words)]).reshape(-1)
            positions = probe_hash_index(keys, frequent_keys, hash_index)
            digests = batch["digest"].to_numpy().view(np.uint64)
            doc_ids = batch["doc_id"]
            doc_shards = hash_to_shard(digests, num_shards)
            misses = np.flatnonzero(positions < 0)
            miss_digests = digests[
                offsets_to_row_indices(np.searchsorted(misses, 2 * offsets))
            ]
            id_fields = {
                "doc_id": doc_ids.fill_null(0).to_numpy(),
                "has_id": np.array(doc_ids.is_valid()),
            }
            messages = (
                _LOOKUPS.rows(
                    hash_to_shard(keys[misses], num_shards),
                    key=keys[misses],
                    asker=miss_digests,
                ),
                _SUMS.rows(
                    doc_shards,
                    owner=digests,
                    **_sum_terms(keys, positions, terms, counts, 2 * offsets),
                ),
                _TEXTS.rows(
                    doc_shards, text=digests, tokens=np.diff(offsets), **id_fields
                ),
            )
            yield from pa.concat_tables(
                messages, promote_options="default"
            ).to_batches()

    def resolve_lookups(shard: pa.Table, messages: pa.Table) -> pa.Table:
        shard_terms = _TERMS.read(shard)
        lookups = _LOOKUPS.read(messages)
        positions = probe_hash_index(
            lookups.key, shard_terms.key, build_hash_index(shard_terms.key)
        )
        runs = _run_offsets(lookups.asker)
        digests = lookups.asker[runs[:-1]]
        sums = _sum_terms(
            lookups.key, positions, shard_terms.term, shard_terms.count, runs
        )
        partial_sums = _SUMS.rows(
            hash_to_shard(digests, num_shards), owner=digests, **sums
        )
        passthrough = messages.drop_columns(list(_LOOKUPS.fields)).filter(
            messages["key"].is_null()
        )
        return pa.concat_tables([partial_sums, passthrough], promote_options="default")

    terms = model.terms
    if num_replicas > 1:
        terms = terms.withColumn(
            "shard",
            F.explode(
                F.sequence(
                    terms.shard * num_replicas, (terms.shard + 1) * num_replicas - 1
                )
            ),
        )
    rows = docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("doc_id", "text"))
    requests = rows.mapInArrow(
        emit_messages,
        RecordLayout(**_LOOKUPS.fields, **_SUMS.fields, **_TEXTS.fields).schema,
    )
    responses = _cogroup_shards(
        terms, requests, resolve_lookups, RecordLayout(**_SUMS.fields, **_TEXTS.fields)
    )
    schema = (
        "doc_id bigint, n_tokens bigint, terms double, known double, log_counts double"
    )
    score = F.col("terms") + F.col("n_tokens") * model.unknown_term
    scored = (
        responses.groupBy("shard")
        .applyInArrow(_aggregate_text_totals, schema)
        .select(
            "doc_id",
            "n_tokens",
            F.col("known").cast("bigint").alias("n_known"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            (
                F.col("log_counts")
                - F.col("n_tokens") * math.log10(model.tokens + model.vocabulary + 1)
            ).alias("base_score"),
        )
    )
    with _limit_batch_size(docs):
        return materialize(scored)


@contextmanager
def _limit_batch_size(docs: DataFrame) -> Iterator[None]:
    """Temporarily reduce Arrow and Parquet batch sizes. Spark's defaults suit small rows, not texts and blocks."""
    with (
        setting(
            docs.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            _BATCH_BYTES,
        ),
        setting(docs.sparkSession, "spark.sql.parquet.columnarReaderBatchSize", 32),
    ):
        yield


def _estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, adding 8 per text for its boundary token."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]
        or 0
    )


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context hash and word hash of every token, and the offsets that group them by text."""
    words = split_on_whitespace(texts)
    tokens = np.insert(words.hashes() | 1, words.offsets, _BOUNDARY_HASH)
    return tokens[:-1], tokens[1:], words.offsets + np.arange(len(words.offsets))


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return combine_hashes(contexts, words) & ~np.uint64(1)


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(np.diff(values, prepend=~values[:1])), len(values))


def _sweep_weight(config: SamplingConfig, sweep: int) -> float:
    """Return the weight of a sweep in the posterior means, which is 0 during burn-in."""
    return 1 / config.samples if sweep > config.burn_in else 0.0


def _map_shards(
    blocks: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    output_layout: RecordLayout,
) -> DataFrame:
    """Apply `func` to each shard's id and rows. This needs no shuffle for a table bucketed by shard."""
    return blocks.groupBy("shard").applyInArrow(
        lambda key, rows: func(key[0].as_py(), rows), output_layout.schema
    )


def _cogroup_shards(
    bucketed: DataFrame,
    messages: DataFrame,
    func: Callable[..., pa.Table],
    output_layout: RecordLayout,
) -> DataFrame:
    """Cogroup a bucketed table with `messages` by shard and apply `func`. Only the messages are shuffled."""
    return (
        bucketed.groupBy("shard")
        .cogroup(messages.groupBy("shard"))
        .applyInArrow(func, output_layout.schema)
    )


def _count_bigrams(docs: DataFrame, num_shards: int) -> DataFrame:
    """Count the occurrences of each distinct bigram, pre-aggregating each batch before the shuffle."""

    def sum_by_key(
        keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Most bigrams are distinct, so sort-based aggregation uses a fraction of the memory of a hash table.
        order = np.argsort(keys)
        runs = _run_offsets(keys[order])
        return order[runs[:-1]], row_sums(counts[order], runs)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, words, _ = _extract_bigrams(batch["text"])
            keys = _bigram_keys(contexts, words)
            unique_indices, counts = sum_by_key(keys, np.ones(len(keys), np.int32))
            # Sort by context to improve compression.
            order = np.argsort(contexts[unique_indices])
            unique_indices = unique_indices[order]
            bigrams = {
                "context": contexts[unique_indices],
                "word": words[unique_indices],
                "count": counts[order],
            }
            yield from _BIGRAMS.rows(
                hash_to_shard(keys[unique_indices], num_shards), **bigrams
            ).to_batches()

    def merge_counts(shard: int, messages: pa.Table) -> pa.Table:
        bigrams = _BIGRAMS.read(messages)
        all_words = np.concatenate([bigrams.context, bigrams.word])
        first_indices, codes = distinct(all_words)
        vocabulary, ranks = np.unique(all_words[first_indices], return_inverse=True)
        contexts, words = np.split(ranks[codes], 2)
        # Sorting gives each bigram the same random numbers regardless of message arrival order.
        unique_indices, counts = sum_by_key(contexts << 32 | words, bigrams.count)
        index_fields = {
            "context_place": contexts[unique_indices],
            "word_place": words[unique_indices],
        }
        return _build_bigram_rows(
            _INDEXED_BIGRAMS, shard, vocabulary, **index_fields, count=counts
        )

    partial_counts = docs.select(sanitise_text().alias("text")).mapInArrow(
        emit_partial_counts, _BIGRAMS.schema
    )
    return _map_shards(partial_counts, merge_counts, _INDEXED_BIGRAMS)


def _build_bigram_rows(
    layout: RecordLayout,
    shard: int,
    word: np.ndarray,
    **bigram_fields: np.ndarray | int,
) -> pa.Table:
    """Build a table of a shard's vocabulary rows followed by its bigram rows."""
    bigram_layout = RecordLayout(
        **{
            name: dtype
            for name, dtype in layout.fields.items()
            if name in bigram_fields
        }
    )
    return pa.concat_tables(
        [
            _SHARD_VOCABULARY.rows(shard, word=word),
            bigram_layout.rows(shard, **bigram_fields),
        ],
        promote_options="default",
    )


def _count_words(bigrams: DataFrame, num_shards: int) -> DataFrame:
    """Return each word's token count and initial table counts, sorted by word hash within each shard."""

    def emit_partial_counts(_: int, rows: pa.Table) -> pa.Table:
        shard_bigrams = _INDEXED_BIGRAMS.read(rows)
        counts = np.bincount(
            shard_bigrams.word_place, shard_bigrams.count, len(shard_bigrams.word)
        )
        return _WORD_COUNTS.rows(
            hash_to_shard(shard_bigrams.word, num_shards),
            count=counts,
            **_tables_by_word(shard_bigrams, None),
        )

    def merge_counts(shard: int, messages: pa.Table) -> pa.Table:
        fields = vars(_WORD_COUNTS.read(messages))
        words, word_indices = np.unique(fields.pop("word"), return_inverse=True)
        totals = {
            name: np.bincount(word_indices, values) for name, values in fields.items()
        }
        return _WORD_COUNTS.rows(shard, word=words, **totals)

    return _map_shards(
        _map_shards(bigrams, emit_partial_counts, _WORD_COUNTS),
        merge_counts,
        _WORD_COUNTS,
    )


def _tables_by_word(
    bigrams: SimpleNamespace, table_counts: np.ndarray | None
) -> dict[str, np.ndarray]:
    """Sum a shard's `table_counts` by context and by word. If None, count one table per bigram."""
    role_indices = {"serves": bigrams.context_place, "served": bigrams.word_place}
    return {"word": bigrams.word} | {
        role: np.bincount(indices, table_counts, len(bigrams.word))
        for role, indices in role_indices.items()
    }


def _init_seating(shard: int, rows: pa.Table) -> pa.Table:
    """Initialise each repeated bigram with one table. Singletons always have one table and need no sampling."""
    bigrams = _INDEXED_BIGRAMS.read(rows)
    repeated = np.flatnonzero(bigrams.count > 1)
    used_indices, (contexts, words) = np.unique(
        [bigrams.context_place[repeated], bigrams.word_place[repeated]],
        return_inverse=True,
    )
    bigram_fields = {
        "context_place": contexts,
        "word_place": words,
        "count": bigrams.count[repeated],
    }
    return _build_bigram_rows(
        _SEATING_STATE,
        shard,
        bigrams.word[used_indices],
        **bigram_fields,
        extra_tables=0,
        mean_tables=0,
    )


def _fetch_word_fields(
    words: DataFrame,
    bigrams: DataFrame,
    num_shards: int,
    context_field: str,
    word_field: str,
) -> DataFrame:
    """Look up two fields of `words` for each shard of `bigrams`, once per distinct word in the shard."""

    def build_requests(shard: int, rows: pa.Table) -> pa.Table:
        vocabulary = _SHARD_VOCABULARY.read(rows).word
        return _WORD_REQUESTS.rows(
            hash_to_shard(vocabulary, num_shards), word=vocabulary, sender=shard
        )

    def build_responses(key: tuple, shard: pa.Table, messages: pa.Table) -> pa.Table:
        state = vars(_WORD_STATE.read(shard))
        shard_requests = _WORD_REQUESTS.read(messages)
        word_indices = np.searchsorted(state["word"], shard_requests.word)
        values = {
            "as_context": state[context_field][word_indices],
            "as_dish": state[word_field][word_indices],
        }
        return _WORD_RESPONSES.rows(
            shard_requests.sender, sender=key[0].as_py(), **values
        )

    requests = _map_shards(
        bigrams.select("shard", "start", "word").dropna(),
        build_requests,
        _WORD_REQUESTS,
    )
    return _cogroup_shards(
        words.select("shard", "start", "word", context_field, word_field),
        requests,
        build_responses,
        _WORD_RESPONSES,
    )


def _unpack_word_responses(
    bigrams: SimpleNamespace, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values from `_fetch_word_fields` for each bigram's context and word.

    Sorting the responses by sender also puts them in word order.
    """
    responses = _WORD_RESPONSES.read(messages)
    order = np.argsort(responses.sender, kind="stable")
    context_values, word_values = (
        values[order].astype(float)
        for values in (responses.as_context, responses.as_dish)
    )
    return context_values[bigrams.context_place], word_values[bigrams.word_place]


def _resample_contexts(
    seating: DataFrame,
    words: DataFrame,
    num_shards: int,
    config: SamplingConfig,
    sweep: int,
) -> DataFrame:
    """Resample each bigram's table count, given its context's new-table weight and its word's parent weight."""

    def resample_shard(key: tuple, shard: pa.Table, messages: pa.Table) -> pa.Table:
        state = _SEATING_STATE.read(shard)
        new_table_weight, parent_weight = _unpack_word_responses(state, messages)
        rng = np.random.default_rng([config.seed, sweep, key[0].as_py(), 1])
        table_counts = draw_tables(
            state.count, new_table_weight * parent_weight, config.context_discount, rng
        )
        state.extra_tables, state.mean_tables = (
            table_counts - 1,
            state.mean_tables + _sweep_weight(config, sweep) * table_counts,
        )
        return _build_bigram_rows(_SEATING_STATE, key[0].as_py(), **vars(state))

    return _cogroup_shards(
        seating,
        _fetch_word_fields(words, seating, num_shards, "opening", "share"),
        resample_shard,
        _SEATING_STATE,
    )


def _resample_parent(
    words: DataFrame,
    seating: DataFrame,
    parent: _ParentTotals,
    num_shards: int,
    config: SamplingConfig,
    sweep: int,
) -> DataFrame:
    """Resample the parent's table counts with context tables as customers, then sample the next sweep's weights."""
    discount = config.parent_discount
    sweep_weight = _sweep_weight(config, sweep)
    scale = config.parent_strength + parent.customers
    strength = config.parent_strength + discount * parent.tables
    new_table_weight = np.random.default_rng([config.seed, sweep]).gamma(
        strength / discount, discount
    )
    base_prob = 1 / (parent.vocabulary + 1)

    def emit_table_counts(_: int, rows: pa.Table) -> pa.Table:
        state = _SEATING_STATE.read(rows)
        return _TABLE_COUNTS.rows(
            hash_to_shard(state.word, num_shards),
            **_tables_by_word(state, state.extra_tables),
        )

    def resample_shard(key: tuple, shard: pa.Table, messages: pa.Table) -> pa.Table:
        state = {"strength": 0.0, "own_share": 0.0} | vars(_WORD_STATE.read(shard))
        extra_tables = _TABLE_COUNTS.read(messages)
        word_indices = np.searchsorted(state["word"], extra_tables.word)
        num_words = len(state["word"])
        context_tables = state["serves"] + np.bincount(
            word_indices, extra_tables.serves, num_words
        )
        customer_counts = state["served"] + np.bincount(
            word_indices, extra_tables.served, num_words
        ).astype(np.int64)
        rng = np.random.default_rng([config.seed, sweep, key[0].as_py(), 2])
        table_counts = draw_tables(
            customer_counts,
            np.full(num_words, new_table_weight * base_prob),
            discount,
            rng,
        )
        context_strength = (
            config.context_strength + config.context_discount * context_tables
        )
        min_weight = np.finfo(np.float32).tiny
        state |= {
            "tables": table_counts,
            "opening": rng.gamma(
                context_strength / config.context_discount, config.context_discount
            )
            + min_weight,
            "share": rng.gamma(
                customer_counts - discount * table_counts + strength * base_prob
            )
            / scale
            + min_weight,
            "strength": state["strength"] + sweep_weight * context_strength,
            "own_share": state["own_share"]
            + sweep_weight * (customer_counts - discount * table_counts) / scale,
        }
        return _WORD_STATE.rows(key[0].as_py(), **state)

    return _cogroup_shards(
        words,
        _map_shards(
            seating.drop("count", "mean_tables"), emit_table_counts, _TABLE_COUNTS
        ),
        resample_shard,
        _WORD_STATE,
    )


def _compute_log_terms(
    bigrams: DataFrame,
    seating: DataFrame,
    words: DataFrame,
    unknown_prob: float,
    num_shards: int,
    config: SamplingConfig,
) -> DataFrame:
    """Decompose log P(w | u) into log backoff(u) + log parent(w), plus a term for each observed bigram.

    Every token in a text occurs once as next word and once as context, so a word's two terms are stored as their sum.
    """

    def compute_word_terms(shard: int, rows: pa.Table) -> pa.Table:
        state = _WORD_STATE.read(rows)
        backoff = state.strength / (config.context_strength + state.count)
        term = np.log10(backoff * (1 + state.own_share.astype(float) / unknown_prob))
        return _TERMS.rows(shard, key=state.word, term=term, count=state.count)

    def compute_bigram_terms(
        key: tuple, shard: pa.Table, messages: pa.Table
    ) -> pa.Table:
        shard_bigrams = _INDEXED_BIGRAMS.read(shard)
        strength, discounted_prob = _unpack_word_responses(shard_bigrams, messages)
        table_counts = np.ones(len(shard_bigrams.count))
        table_counts[shard_bigrams.count > 1] = _SEATING_STATE.read(
            messages
        ).mean_tables
        gain = (shard_bigrams.count - config.context_discount * table_counts) / (
            strength * (discounted_prob + unknown_prob)
        )
        keys = _bigram_keys(
            shard_bigrams.word[shard_bigrams.context_place],
            shard_bigrams.word[shard_bigrams.word_place],
        )
        return _TERMS.rows(
            key[0].as_py(), key=keys, term=np.log10(1 + gain), count=shard_bigrams.count
        )

    responses = _fetch_word_fields(words, bigrams, num_shards, "strength", "own_share")
    messages = responses.unionByName(
        seating.select("shard", "start", "mean_tables"), allowMissingColumns=True
    )
    return _cogroup_shards(bigrams, messages, compute_bigram_terms, _TERMS).union(
        _map_shards(words, compute_word_terms, _TERMS)
    )


def _broadcast_frequent(terms: DataFrame, max_per_shard: int) -> Broadcast:
    """Broadcast each shard's most frequent words and bigrams as (keys, hash index, terms, counts)."""

    def select_top_terms(shard: int, rows: pa.Table) -> pa.Table:
        fields = vars(_TERMS.read(rows))
        repeated = np.flatnonzero(fields["count"] > 1)
        top_indices = repeated[np.argsort(-fields["count"][repeated])[:max_per_shard]]
        return _TERMS.rows(
            shard, **{name: values[top_indices] for name, values in fields.items()}
        )

    top_terms = _TERMS.read(_map_shards(terms, select_top_terms, _TERMS).toArrow())
    return terms.sparkSession.sparkContext.broadcast(
        (
            top_terms.key,
            build_hash_index(top_terms.key),
            top_terms.term,
            top_terms.count,
        )
    )


def _sum_terms(
    keys: np.ndarray,
    positions: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> dict[str, np.ndarray]:
    """Sum the terms, known words and log word counts for each run of keys, skipping unmatched keys."""
    matched_indices = np.flatnonzero(positions >= 0)
    word_indices = matched_indices[keys[matched_indices] & 1 == 1]
    word_offsets = np.searchsorted(word_indices, offsets)
    return {
        "terms": row_sums(
            terms[positions[matched_indices]].astype(float),
            np.searchsorted(matched_indices, offsets),
        ),
        "known": np.diff(word_offsets),
        "log_counts": row_sums(
            np.log10(counts[positions[word_indices]] + 1), word_offsets
        ),
    }


def _aggregate_text_totals(messages: pa.Table) -> pa.Table:
    """Aggregate partial sums by text.

    Rows with the same id and text emit identical sums, so their totals are divided by the number of such rows.
    """
    texts, sums = _TEXTS.read(messages), vars(_SUMS.read(messages))
    unique_digests, text_indices, row_counts = np.unique(
        texts.text, return_inverse=True, return_counts=True
    )
    group_indices = np.searchsorted(unique_digests, sums.pop("owner"))
    totals = {
        name: (np.bincount(group_indices, values, len(unique_digests)) / row_counts)[
            text_indices
        ]
        for name, values in sums.items()
    }
    return pa.table(
        {
            "doc_id": pa.array(texts.doc_id, mask=~texts.has_id),
            "n_tokens": texts.tokens,
            **totals,
        }
    )
