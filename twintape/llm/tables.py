"""Readers for the corpus tables. Each is stored as a `<name>.parquet` file or directory under the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DOCUMENTS_PER_CORE = 20_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id`, `text`, `lang`, `source` and `n_chars`. Repartition small inputs with few files to use all cores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(docs.inputFiles()) < num_cores
        and docs.count() < num_cores * _DOCUMENTS_PER_CORE
    )
    return docs.repartition(num_cores, "doc_id") if needs_repartition else docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and the 0/1 labels `quality` and `toxic`. Only a subset of the documents is labelled."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
