"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Both classifiers are trained
on the tables in that directory, so any stage can also run standalone on other documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.llm.language import filter_by_language
from twintape.llm.near_duplicates import drop_near_duplicates
from twintape.llm.packing import explode_pieces, pack_documents
from twintape.llm.queries import fit_language_model, fit_toxicity_model
from twintape.llm.tables import read_documents
from twintape.llm.tokens import BYTE_BPE, resolve_tokenizer_path
from twintape.llm.toxicity import drop_toxic
from twintape.storage.scratch import ScratchTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no language with probability above 0.5."""
    return filter_by_language(docs, fit_language_model(spark, sf_dir))


def keep_civil_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.5 or higher."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest ID and one copy of repeated rows."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per piece, with its token `ids` and their CRC32."""
    return explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(BYTE_BPE))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_civil_texts),
    ("near_dedup", keep_first_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written as Parquet and replaces the previous one."""
    scratch = ScratchTables()
    (_, first_stage), *remaining_stages = STAGES
    docs = scratch.store(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        docs = scratch.supersede(docs, stage(spark, docs, sf_dir))
    return docs
