"""A bag-of-subwords toxicity classifier.

Each text is represented as a bag of words and their character n-grams, hashed into buckets. The bucket embeddings
are averaged and fed to a linear softmax, and both layers are trained jointly (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017). An unseen misspelling still shares most n-grams with the original word.

Feature selection limits embeddings to the buckets most informative about the label; the others stay zero.
Otherwise, the signal from a few insults in a thousand-word text would be lost in the noise.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.llm.arrays import (
    distinct,
    from_binary,
    hash_spans,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    sorted_unique_per_row,
    to_binary,
)
from twintape.llm.text import (
    split_on_whitespace_and_punctuation,
    map_texts,
    slice_bounds,
    slice_text_batches,
    sanitise_text,
)
from twintape.storage.scratch import staged

_log = logging.getLogger(__name__)

_BUCKET_BITS = 22
_NGRAM_CHARS = (3, 4, 5)
# Text expands to about three subwords per byte, so training uses smaller slices than scoring.
_TRAINING_SLICE_BYTES = 512 << 10
_SHARES_PER_BLOCK = 1 << 16
# A two-class softmax depends only on the toxic logit minus the clean logit.
_CONTRAST = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        documents_per_label: maximum number of training documents per label, sampled by hash.
        subwords: maximum number of buckets with an embedding. This and the sample size bound the data collected.
        min_evidence: minimum G statistic between a bucket and the label for the bucket to be selected.
        min_evidence_per_text: minimum G statistic per text containing the bucket, also required for selection. In a
            large sample, even common subwords correlate weakly with a label and would outweigh the informative ones.
        dimensions: embedding size.
        steps, learning_rate: settings for the full-batch Adam optimiser.
        decay: L2 regularisation strength, relative to one document's loss.
    """

    documents_per_label: int = 10_000
    subwords: int = 2048
    min_evidence: float = 10.0
    min_evidence_per_text: float = 0.1
    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.05
    decay: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the selected buckets and a softmax layer over the clean and toxic classes."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Texts with no words are scored on the bias alone."""
        # Both layers are linear, so each embedding can be projected once, before averaging.
        margins = self.embeddings @ (self.weights @ _CONTRAST)
        buckets = self.buckets
        bias = self.bias @ _CONTRAST

        def score_batch(texts: pa.Array) -> pa.Array:
            bags = _build_subword_bags(texts).restricted_to(buckets)
            totals = row_sums(
                row_sums(margins[bags.subwords], bags.word_offsets)[bags.words],
                bags.text_offsets,
            )
            return pa.array(_sigmoid(bias + totals / np.maximum(bags.sizes, 1)))

        return map_texts(score_batch, "double", text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability `score` and `predicted` (1 if score >= 0.5, else 0), without a shuffle."""
    scored = docs.withColumn("score", model.probability())
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity probability below `threshold`, unchanged."""
    return docs.filter(model.probability() < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels and null ids are ignored. If an id has several texts, the last in binary order is used. Identical
    texts are deduplicated and treated as toxic if any copy is labelled toxic. If no subword separates the classes,
    a warning is logged and every text is scored with the smoothed fraction of toxic examples.
    """
    with staged(_sample_examples(docs, labels, config)) as examples:
        buckets = _select_top_buckets(examples, config)
        if len(buckets) == 0:
            _log.warning(
                "no subword tells toxic texts from clean ones, so all texts will get the same score"
            )
        return _train(buckets, _compute_bag_frequencies(examples, buckets), config)


class _Bags(NamedTuple):
    """Ragged arrays mapping each text to its `words` and each distinct word to its `subwords`."""

    words: np.ndarray
    text_offsets: np.ndarray
    subwords: np.ndarray
    word_offsets: np.ndarray
    sizes: np.ndarray

    def restricted_to(self, buckets: np.ndarray) -> "_Bags":
        """Keep only the subwords in `buckets`, reindexed by position there. `sizes` keeps the unfiltered counts."""
        bucket_to_index = np.full(
            1 << _BUCKET_BITS, len(buckets), np.min_scalar_type(len(buckets))
        )
        bucket_to_index[buckets] = np.arange(len(buckets))
        subwords = bucket_to_index[self.subwords]
        selected = np.flatnonzero(subwords < len(buckets))
        return self._replace(
            subwords=subwords[selected],
            word_offsets=np.searchsorted(selected, self.word_offsets),
        )

    def by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the subwords of each text as a ragged array, including duplicates."""
        counts = np.diff(self.word_offsets)[self.words]
        return (
            self.subwords[concat_ranges(self.word_offsets[self.words], counts)],
            sizes_to_offsets(counts)[self.text_offsets],
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_subword_bags(texts: pa.Array) -> _Bags:
    words = split_on_whitespace_and_punctuation(texts)
    hashes = words.hashes()
    unique_indices, word_ids = distinct(hashes)
    # Include the surrounding spaces as word boundary markers in the n-grams.
    lengths = words.ends[unique_indices] - words.starts[unique_indices] + 2
    data = words.data[concat_ranges(words.starts[unique_indices] - 1, lengths)]
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_char_starts = np.searchsorted(char_offsets, sizes_to_offsets(lengths))
    ngram_counts = [
        np.maximum(np.diff(word_char_starts) - n + 1, 0) for n in _NGRAM_CHARS
    ]
    word_offsets = sizes_to_offsets(1 + sum(ngram_counts))
    subwords = np.empty(word_offsets[-1], np.uint64)
    subwords[word_offsets[:-1]] = hashes[unique_indices]
    write_offsets = word_offsets[:-1] + 1
    for n, count in zip(_NGRAM_CHARS, ngram_counts, strict=True):
        starts = concat_ranges(word_char_starts[:-1], count)
        subwords[concat_ranges(write_offsets, count)] = hash_spans(
            data, char_offsets[starts], char_offsets[starts + n]
        )
        write_offsets += count
    sizes = row_sums(np.diff(word_offsets)[word_ids], words.offsets)
    return _Bags(
        word_ids,
        words.offsets,
        (subwords >> 64 - _BUCKET_BITS).astype(np.int32),
        word_offsets,
        sizes,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a bounded sample of distinct labelled texts. Only ids are sorted, and only sampled texts are shuffled."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    candidates = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sort_key = F.xxhash64("doc_id", F.lit(config.seed))
    clean, toxic = (
        candidates.filter(F.col("toxic") == label)
        .orderBy(sort_key)
        .limit(config.documents_per_label)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", sanitise_text().alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    # Rows per id and ids per text are unbounded, so deduplicate both with map-side partial aggregation.
    deduped_by_id = sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    deduped_by_text = deduped_by_id.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return deduped_by_text.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )


def _select_top_buckets(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select the buckets with the highest G statistic between bucket presence and label."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in slice_text_batches(batches, _TRAINING_SLICE_BYTES):
            buckets, offsets = sorted_unique_per_row(
                *_build_subword_bags(batch["text"]).by_text()
            )
            flat_indices = (
                batch["toxic"].to_numpy()[offsets_to_row_indices(offsets)]
                << _BUCKET_BITS
            ) + buckets
            np.add.at(counts.reshape(-1), flat_indices, np.int32(1))
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    def log_likelihood(n_clean: Column, n_toxic: Column) -> Column:
        terms = (
            F.when(n > 0, n * F.log(n / (n_clean + n_toxic))).otherwise(0.0)
            for n in (n_clean, n_toxic)
        )
        return sum(terms)

    label_counts = dict(examples.groupBy("toxic").count().collect())
    total_clean, total_toxic = (F.lit(label_counts.get(label, 0)) for label in (0, 1))
    clean, toxic = F.sum("clean"), F.sum("toxic")
    split_log_likelihood = log_likelihood(clean, toxic) + log_likelihood(
        total_clean - clean, total_toxic - toxic
    )
    counts = examples.mapInArrow(
        count_document_frequencies, "bucket bigint, clean int, toxic int"
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(total_clean, total_toxic))
    threshold = F.greatest(
        F.lit(config.min_evidence), config.min_evidence_per_text * (clean + toxic)
    )
    bucket_stats = counts.groupBy("bucket").agg(
        g_statistic.alias("evidence"), threshold.alias("needed")
    )
    ranked = bucket_stats.filter("evidence >= needed").orderBy(
        F.desc("evidence"), "bucket"
    )
    return ranked.limit(config.subwords).toArrow()["bucket"].to_numpy()


def _compute_bag_frequencies(examples: DataFrame, buckets: np.ndarray) -> pa.Table:
    """Collect each example's label and sparse features: indices into `buckets` and their relative frequencies."""

    def compute_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _TRAINING_SLICE_BYTES):
            bags = _build_subword_bags(batch["text"]).restricted_to(buckets)
            indices, offsets = bags.by_text()
            packed_keys, counts = np.unique(
                offsets_to_row_indices(offsets) << 32 | indices, return_counts=True
            )
            offsets = np.searchsorted(packed_keys >> 32, np.arange(len(offsets)))
            columns = {
                "places": to_binary(packed_keys.astype(np.int32), offsets),
                "shares": to_binary(
                    (counts / bags.sizes[packed_keys >> 32]).astype(np.float32), offsets
                ),
            }
            yield pa.record_batch(
                {"digest": batch["digest"], "toxic": batch["toxic"], **columns}
            )

    hashed = examples.withColumn("digest", F.xxhash64("text"))
    bags = hashed.mapInArrow(
        compute_frequencies, "digest bigint, toxic int, places binary, shares binary"
    )
    return bags.toArrow().sort_by("digest")


def _train(
    buckets: np.ndarray, bags: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    """Minimise the softmax loss jointly over the embeddings, weights and bias."""
    indices, offsets = from_binary(bags["places"], np.int32)
    freqs = from_binary(bags["shares"], np.float32)[0]
    # Relative frequencies are tiny. Scaling by their median keeps all parameters near 1.
    scale = float(np.median(freqs)) if len(freqs) else 1.0
    targets = np.eye(2)[bags["toxic"].to_numpy()]
    # Add an empty pseudo-example as a prior, so predictions favour clean when the labels are uninformative.
    targets = np.vstack([targets, [0.75, 0.25]])
    offsets = np.append(offsets, offsets[-1])

    embeddings = np.zeros((len(buckets), config.dimensions))
    weights = np.random.default_rng(config.seed).normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    )
    bias = np.log(targets.mean(axis=0))
    parameters = (embeddings, weights, bias)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, config.steps + 1):
        # Project the embeddings before averaging to avoid materialising a row per subword.
        margins = embeddings @ (weights @ _CONTRAST) / scale
        bias_grad = 0.0
        bucket_grad = np.zeros(len(buckets))
        for start, end in slice_bounds(np.diff(offsets), _SHARES_PER_BLOCK):
            block = slice(offsets[start], offsets[end])
            bounds = offsets[start : end + 1] - offsets[start]
            logits = (
                row_sums(freqs[block] * margins.take(indices[block]), bounds)
                + bias @ _CONTRAST
            )
            errors = _sigmoid(logits) - targets[start:end, 1]
            bucket_grad += np.bincount(
                indices[block],
                freqs[block] * np.repeat(errors, np.diff(bounds)),
                len(buckets),
            )
            bias_grad += errors.sum()
        bucket_grad = np.outer(bucket_grad / scale, _CONTRAST)
        gradients = (
            bucket_grad @ weights.T + config.decay * embeddings,
            embeddings.T @ bucket_grad + config.decay * weights,
            bias_grad * _CONTRAST,
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, gradient, (mean, mean_square) in zip(
            parameters, gradients, moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            param -= (
                learning_rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8)
            )
    return ToxicityModel(buckets, embeddings / scale, weights, bias)
