"""Streaming jobs that build daily candles from the bar streams."""

from pyspark.sql import DataFrame, SparkSession

from twintape.functions.times import session_day
from twintape.operators.ranking import get_latest_records
from twintape.operators.repair import reconcile
from twintape.operators.resample import to_date_keyed, aggregate_session_candles
from twintape.operators.reshape import union_venues
from twintape.settings import (
    ANCHOR,
    BAR_KEY,
    DEFAULT_RULES,
    PAIR_BUCKETS,
    VENUES,
    Rules,
    Venue,
)
from twintape.sources.bars import ARCHIVE_PRECEDENCE, parse_archived_bars
from twintape.sources.tables import stream_table
from twintape.storage.scratch import resolve_output_folder
from twintape.storage.table import Table, by_hash, by_month, by_year
from twintape.streaming.runner import CATCH_UP_TRIGGER, Pace, run_micro_batches


def stream_session_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the anchor venue's daily candles in `session_candles/candles` as four-hour bars arrive.

    A revised bar can lower a day's high, so the bars are also stored and affected days are re-aggregated.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/session_candles"
    bars_table = Table(spark, f"{job_dir}/bars", by_month("day"))
    candles_table = Table(spark, f"{job_dir}/candles", by_month("day"))
    bar_key = ["key_name", "day", "ts"]

    def process_batch(batch_df: DataFrame) -> None:
        bars_table.merge(
            batch_df,
            bar_key,
            lambda df: get_latest_records(df, bar_key, ARCHIVE_PRECEDENCE),
        )
        candles_table.refresh(
            bars_table,
            batch_df.select("key_name", "day"),
            lambda df: to_date_keyed(aggregate_session_candles(df, rules)),
        )

    stream_df = _read_bar_stream(spark, data_dir, ANCHOR, rules, pace)
    return run_micro_batches(
        [bars_table, candles_table],
        stream_df.withColumn("day", session_day("ts", rules.session_hour)),
        process_batch,
        pace,
    )


def stream_repaired_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    buckets: int = PAIR_BUCKETS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Reconcile both venues' bar streams continuously into `repaired_candles/candles`.

    Scores use a pair's full history and repairs look one day ahead, so stored rows are provisional:
    every pair in a batch is fully recomputed.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/repaired_candles"
    bars_table = Table(
        spark, f"{job_dir}/bars", by_hash("key_name", buckets), by_year("ts")
    )
    candles_table = Table(spark, f"{job_dir}/candles", by_hash("key_name", buckets))

    def process_batch(batch_df: DataFrame) -> None:
        bars_table.merge(
            batch_df,
            BAR_KEY,
            lambda df: get_latest_records(df, BAR_KEY, ARCHIVE_PRECEDENCE),
        )
        candles_table.refresh(
            bars_table, batch_df.select("key_name"), lambda df: reconcile(df, rules)
        )

    stream_df = union_venues(
        *(_read_bar_stream(spark, data_dir, venue, rules, pace) for venue in VENUES)
    )
    return run_micro_batches(
        [bars_table, candles_table], stream_df, process_batch, pace
    )


def _read_bar_stream(
    spark: SparkSession, data_dir: str, venue: Venue, rules: Rules, pace: Pace
) -> DataFrame:
    return parse_archived_bars(
        stream_table(spark, data_dir, f"{venue.name}_bars", pace.files_per_batch),
        venue,
        rules,
    )
