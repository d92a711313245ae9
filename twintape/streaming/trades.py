"""Streaming jobs that maintain tables derived from both venues' trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.functions.times import date_of, floor_time
from twintape.operators import trades
from twintape.settings import PAIR_BUCKETS, TRADE_KEY, VENUES
from twintape.sources.tables import stream_table
from twintape.sources.trades import parse_archived_trades, distinct_trades
from twintape.storage.scratch import ScratchTables, resolve_output_folder
from twintape.storage.table import Table, by_day, by_hash, by_month
from twintape.streaming.runner import CATCH_UP_TRIGGER, Pace, run_micro_batches


def stream_latest_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = PAIR_BUCKETS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Keep each pair's latest 1000 anchor and 100 target trades in `latest_trades/snapshot`.

    A trade that has been displaced can never rank again, so the snapshot is all the state there is.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/latest_trades"
    snapshot_table = Table(spark, f"{job_dir}/snapshot", by_hash("key_name", buckets))

    def keep_latest(df: DataFrame) -> DataFrame:
        return trades.get_latest_trades(distinct_trades(df)).drop("recency")

    def process_batch(batch_df: DataFrame) -> None:
        snapshot_table.merge(
            trades.round_amounts(batch_df), ["venue", "key_name"], keep_latest
        )

    return run_micro_batches(
        [snapshot_table], _read_trade_stream(spark, data_dir, pace), process_batch, pace
    )


def stream_trade_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the output of `trades_to_candles` in the table `trade_candles/candles` as trades arrive.

    Processed trades are stored by day, so duplicates are detected no matter how late they arrive, and
    only the bars affected by a batch are re-aggregated. Returns one row per venue, pair and bar.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/trade_candles"
    trades_table = Table(spark, f"{job_dir}/trades", by_day("bar_start"))
    candles_table = Table(spark, f"{job_dir}/candles", by_day("bar_start"))

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = trades.filter_executed_trades(distinct_trades(batch_df))
        trades_table.insert_new(incoming_df, [*TRADE_KEY, "bar_start"])
        candles_table.refresh(
            trades_table,
            incoming_df.select("venue", "key_name", "bar_start"),
            trades.candles_of,
        )

    candles_df = run_micro_batches(
        [trades_table, candles_table],
        _read_trade_stream(spark, data_dir, pace),
        process_batch,
        pace,
    )
    return candles_df.drop("vwap", "buy_volume", "sell_volume")


def stream_venue_deviation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain `venue_deviation/minutes`, which tracks intraday price divergence between the venues.

    Returns one row per pair and clock minute in which both venues traded, with each venue's last price and
    trade count, and the deviation between the two prices.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/venue_deviation"
    trades_table = Table(spark, f"{job_dir}/trades", by_day("minute_start"))
    deviations_table = Table(spark, f"{job_dir}/minutes", by_day("minute_start"))

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = distinct_trades(
            batch_df.filter("price > 0").drop("qty", "side")
        )
        incoming_df = deduplicated_df.withColumn("minute_start", floor_time("ts", 1))
        trades_table.insert_new(incoming_df, [*TRADE_KEY, "minute_start"])
        deviations_table.refresh(
            trades_table,
            incoming_df.select("key_name", "minute_start"),
            trades.minute_deviations,
        )

    return run_micro_batches(
        [trades_table, deviations_table],
        _read_trade_stream(spark, data_dir, pace),
        process_batch,
        pace,
    )


def stream_trading_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pause_minutes: int = 30,
    buckets: int = PAIR_BUCKETS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sessionize trades per venue and pair into `trading_bursts/bursts`, splitting on inactivity gaps.

    Trades are pre-aggregated per time slot, and bursts near the affected slots are recomputed from these
    aggregates, so a late trade can extend a burst or merge two without rereading the pair's older trades.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/trading_bursts"
    trades_table = Table(spark, f"{job_dir}/trades", by_day("slot_start"))
    slots_table = Table(
        spark, f"{job_dir}/slots", by_hash("key_name", buckets), by_month("slot_start")
    )
    bursts_table = Table(spark, f"{job_dir}/bursts", by_hash("key_name", buckets))

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = distinct_trades(batch_df.drop("price", "side"))
        incoming_df = deduplicated_df.withColumn(
            "slot_start", floor_time("ts", pause_minutes)
        )
        trades_table.insert_new(incoming_df, [*TRADE_KEY, "slot_start"])
        slots_table.refresh(
            trades_table,
            incoming_df.select("venue", "key_name", "slot_start"),
            trades.slot_activity,
        )
        if bursts_table.exists():
            _recompute_bursts(bursts_table, slots_table, incoming_df, pause_minutes)
        else:
            bursts_table.overwrite(
                trades.sessionize_activity(slots_table.read(), pause_minutes)
            )

    return run_micro_batches(
        [trades_table, slots_table, bursts_table],
        _read_trade_stream(spark, data_dir, pace),
        process_batch,
        pace,
    )


def _recompute_bursts(
    bursts_table: Table, slots_table: Table, incoming_df: DataFrame, pause_minutes: int
) -> None:
    """Recompute bursts within `pause_minutes` of the incoming trades, reading slots only for the months they span."""
    feed_key = ["venue", "key_name"]
    gap = F.make_dt_interval(mins=F.lit(pause_minutes))
    overlaps = (F.col("last_ts") >= F.col("since")) & (
        F.col("first_ts") <= F.col("until")
    )
    with ScratchTables() as scratch:
        batch_bounds_df = incoming_df.groupBy(*feed_key).agg(
            (F.min("ts") - gap).alias("since"), (F.max("ts") + gap).alias("until")
        )
        batch_bounds_df = scratch.store(batch_bounds_df)
        existing_df = bursts_table.read(like=batch_bounds_df).join(
            batch_bounds_df, feed_key
        )
        affected_ranges = batch_bounds_df.union(
            existing_df.filter(overlaps).select(*feed_key, "first_ts", "last_ts")
        ).groupBy(*feed_key)
        affected_ranges = scratch.store(
            affected_ranges.agg(
                F.min("since").alias("since"), F.max("until").alias("until")
            )
        )
        first_month = F.trunc(date_of(F.col("since") - gap), "month")
        months = F.explode(
            F.sequence(first_month, date_of("until"), F.expr("INTERVAL 1 MONTH"))
        ).alias("slot_start")
        affected_slots_df = (
            slots_table.read(like=affected_ranges.select("key_name", months))
            .join(affected_ranges, feed_key)
            .filter(overlaps)
        )
        unchanged_df = existing_df.filter(~overlaps).drop("since", "until")
        bursts_table.replace(
            batch_bounds_df.select(*feed_key),
            unchanged_df.unionByName(
                trades.sessionize_activity(affected_slots_df, pause_minutes)
            ),
        )


def _read_trade_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    """Read both venues' trade streams, normalized to a common schema."""
    streams = (
        stream_table(spark, data_dir, f"{venue.name}_trades", pace.files_per_batch)
        for venue in VENUES
    )
    return parse_archived_trades(*streams)
