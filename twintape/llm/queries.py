"""Jobs that run each corpus operator on the `documents` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.llm.language import LanguageModel, fit_languages, identify_language
from twintape.llm.near_duplicates import find_near_duplicates
from twintape.llm.packing import explode_pieces, pack_documents
from twintape.llm.pitman_yor import fit_pitman_yor, score_texts
from twintape.llm.quality import apply_quality_rules
from twintape.llm.segmentation import PIECE_BPE, PieceModel, sample_segmentations
from twintape.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from twintape.llm.spot_signatures import group_by_fingerprint
from twintape.llm.tables import in_fold, read_documents, read_labels
from twintape.llm.text import sanitise_text
from twintape.llm.tokens import BYTE_BPE, count_tokens, resolve_tokenizer_path
from twintape.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# (held-out fold, number of folds) for each model.
_TOXICITY_HELD_OUT = (0, 5)
_PERPLEXITY_HELD_OUT = (2, 7)
_LANGUAGE_HELD_OUT = (2, 4)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier, holding out the labels in one of five folds."""
    train_labels = read_labels(spark, data_dir).filter(~in_fold(*_TOXICITY_HELD_OUT))
    return fit_toxicity(read_documents(spark, data_dir), train_labels)


def fit_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identifier, holding out the documents in one of four folds."""
    return fit_languages(
        read_documents(spark, data_dir).filter(~in_fold(*_LANGUAGE_HELD_OUT))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label, with a `held_out` flag for evaluation."""
    scored = score_toxicity(
        read_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*_TOXICITY_HELD_OUT).alias("held_out"), "score", "predicted"
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity, with one of seven folds `held_out` from training.

    `base_score` is the log10 probability under a smoothed unigram model. `train_tokens` is the training token count.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*_PERPLEXITY_HELD_OUT)
    model = fit_pitman_yor(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens and return each piece's position and token id checksum."""
    sequences = pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = explode_pieces(sequences)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% three-word shingle similarity and pick one to keep per group."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with similar content, ignoring boilerplate such as menus and banners."""
    return group_by_fingerprint(read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    *,
    limit: int = 512
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    with_counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    )
    n_bytes = F.octet_length(sanitise_text()).cast("bigint").alias("n_bytes")
    return with_counts.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with scores and a round-trip check for each."""
    model = PieceModel(spark, resolve_tokenizer_path(PIECE_BPE, tokenizer_dir))
    return sample_segmentations(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot. `grown_shard` is its shard after adding one more, to plan rebalancing.

    `law` indicates that placement depends only on the key. `size` is the text's bytes plus a 16-byte record header.
    """
    text_bytes = sanitise_text().cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, build_uniform_tree(shards)).withColumn(
        "grown_shard", shard_for_key(build_uniform_tree(shards + 1))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the amount of per-source boilerplate removed, and its `kept` flag."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    annotated = apply_quality_rules(read_documents(spark, data_dir))
    return annotated.select(
        "doc_id", *metric_cols, "kept", "n_removed_lines", "removed_chars", "depleted"
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score, with a `held_out` flag for evaluation."""
    predictions = identify_language(
        read_documents(spark, data_dir), fit_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id", in_fold(*_LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", "score"
    )
