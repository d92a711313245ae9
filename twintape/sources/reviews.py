"""Read analyst reviews of the target venue's daily bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.functions.symbols import key_name
from twintape.settings import TARGET
from twintape.sources.tables import read_table


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null verdict for each reviewed bar, as key_name, day and is_bad."""
    return (
        read_table(spark, data_dir, "bar_reviews")
        .filter(F.isnotnull("is_bad"))
        .groupBy(key_name("symbol", TARGET), F.col("session_day").alias("day"))
        .agg(F.max_by("is_bad", "review_id").alias("is_bad"))
    )
