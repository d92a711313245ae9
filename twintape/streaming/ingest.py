"""Streaming ingestion of raw candle and trade pages."""

from pyspark.sql import DataFrame, SparkSession

from twintape.operators.ranking import get_latest_records
from twintape.settings import (
    BAR_KEY,
    DEFAULT_RULES,
    PAIR_BUCKETS,
    TRADE_BLOCK_BITS,
    TRADE_KEY,
    Rules,
)
from twintape.sources import bars, trades
from twintape.sources.pages import (
    PAGE_PRECEDENCE,
    check_pages,
    repartition_for_parsing,
    with_records,
)
from twintape.sources.quarantine import quarantine_malformed_pages
from twintape.sources.tables import stream_table
from twintape.storage.scratch import resolve_output_folder, staged
from twintape.storage.table import Table, by_block, by_hash, by_month
from twintape.streaming.runner import CATCH_UP_TRIGGER, Pace, run_micro_batches


def stream_candle_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream candle pages and upsert the latest version of each bar into `candle_ingest/bars`.

    Each bar records its source page, so a late-arriving older page never overwrites it. Malformed
    pages go to `candle_ingest/quarantine`. Returns one row per venue, pair and timestamp.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/candle_ingest"
    table = Table(spark, f"{job_dir}/bars", by_month("ts"))

    def process_batch(batch_df: DataFrame) -> None:
        with staged(
            with_records(repartition_for_parsing(batch_df), "candle")
        ) as pages_df:
            quarantine_malformed_pages([check_pages(pages_df, "candle")], job_dir)
            bars_df = bars.parse_all_bar_pages(pages_df, rules)
            table.merge(
                bars_df,
                BAR_KEY,
                lambda df: get_latest_records(df, BAR_KEY, PAGE_PRECEDENCE),
            )

    stream_df = stream_table(spark, data_dir, "candle_pages", pace.files_per_batch)
    return run_micro_batches([table], stream_df, process_batch, pace).drop(
        "page_no", "record_no"
    )


def stream_trade_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = PAIR_BUCKETS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream trade pages and upsert the latest version of each trade into `trade_ingest/trades`.

    Snapshots overlap and later ones may correct a trade, even its timestamp, so partitioning is by pair and id.
    Malformed pages go to `trade_ingest/quarantine`. Returns one row per venue, pair and trade id.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/trade_ingest"
    table = Table(
        spark,
        f"{job_dir}/trades",
        by_hash("key_name", buckets),
        by_block("trade_id", TRADE_BLOCK_BITS),
    )

    def process_batch(batch_df: DataFrame) -> None:
        with staged(
            with_records(repartition_for_parsing(batch_df), "trade")
        ) as pages_df:
            quarantine_malformed_pages([check_pages(pages_df, "trade")], job_dir)
            table.merge(
                trades.parse_trade_pages(pages_df),
                TRADE_KEY,
                lambda df: get_latest_records(df, TRADE_KEY, PAGE_PRECEDENCE),
            )

    stream_df = stream_table(spark, data_dir, "trade_pages", pace.files_per_batch)
    return run_micro_batches([table], stream_df, process_batch, pace).drop(
        *PAGE_PRECEDENCE
    )
