"""Jobs that build and update stored tables. An interrupted job can be rerun to completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.operators.align import align
from twintape.operators.filling import fill_gaps
from twintape.operators.pairs import unambiguous_pairs
from twintape.operators.repair import reconcile, repair_prices, get_repairable_pairs
from twintape.operators.resample import to_date_keyed
from twintape.plans.inputs import (
    read_daily_candles,
    parse_daily_candles,
    filter_pages_by_pairs,
)
from twintape.plans.stored_bars import (
    get_or_create_bar_table,
    parse_landed_bars,
    upsert_bars,
)
from twintape.session import run_concurrently
from twintape.settings import (
    BAR_KEY,
    DEFAULT_RULES,
    PAIR_BUCKETS,
    TRADE_BLOCK_BITS,
    TRADE_KEY,
    OHLCV_COLUMNS,
    Rules,
)
from twintape.sources.catalogues import current_symbols
from twintape.sources.quarantine import read_validated_pages
from twintape.sources.trades import get_latest_page_trades, read_trades
from twintape.storage.scratch import (
    broadcast_if_small,
    materialize,
    resolve_output_folder,
)
from twintape.storage.table import Table, by_block, by_hash, by_month, by_year


def repaired_history_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Reconcile all common pairs in the landed pages and write the result to the `repaired_history` table.

    Each run overwrites the table and returns it: one row per pair and day, in the format that `repair_anomalies`
    produces from the archives.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    catalogues_df, candle_pages_df = read_validated_pages(
        spark, data_dir, ["catalogue", "candle"], output_dir, strict
    )
    common_pairs_df = materialize(unambiguous_pairs(current_symbols(catalogues_df)))
    history_table = Table(spark, f"{output_dir}/repaired_history", by_year("day"))
    history_table.overwrite(
        repair_prices(
            align(
                *parse_daily_candles(
                    filter_pages_by_pairs(candle_pages_df, common_pairs_df), rules
                )
            ),
            rules,
        )
    )
    return history_table.read()


def gap_filled_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write gap-filled repaired candles to the `filled_history` table, for models that need a continuous series.

    Each run overwrites the table and returns it: one row per venue, repaired pair and day. `origin` records the
    candle's source: 'own', 'other_venue', 'carried' (forward-filled from the previous day) or 'none'.
    """
    sessions_df, target_df = read_daily_candles(spark, data_dir, rules)
    sessions_df = materialize(sessions_df)
    history_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/filled_history",
        by_year("day"),
    )
    history_table.overwrite(
        fill_gaps(
            repair_prices(align(sessions_df, target_df), rules),
            to_date_keyed(sessions_df),
        )
    )
    return history_table.read()


def merge_candle_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Upsert the landed candle pages into the `bars` table, which is initialised from the archives.

    Each stored bar records its last `change` and the `merge_no` that made it. Returns the table with
    each bar's change type for this run: 'inserted', 'updated' or 'kept'.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    bars_table, landed_df = run_concurrently(
        spark,
        lambda: get_or_create_bar_table(
            spark, data_dir, f"{output_dir}/bars", rules, by_month("ts")
        ),
        lambda: _load_validated_bars(spark, data_dir, output_dir, rules, strict),
    )
    change_col = upsert_bars(bars_table, landed_df)
    return bars_table.read().select(*BAR_KEY, *OHLCV_COLUMNS, change_col)


def incremental_repair_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    buckets: int = PAIR_BUCKETS,
    strict: bool = False,
) -> DataFrame:
    """Incrementally refresh the `repaired` table, recomputing only the pairs present in the landed pages.

    A new day shifts a pair's mean and standard deviation, so the pages are merged into the `pair_bars` table
    and each affected pair is fully recomputed from it. Both tables are hash-partitioned by pair, and the refresh
    reads only the affected buckets. Returns the repaired candles, with `refreshed` true for the affected pairs.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    pair_partitioning = by_hash("key_name", buckets)
    bars_table, landed_df = run_concurrently(
        spark,
        lambda: get_or_create_bar_table(
            spark,
            data_dir,
            f"{output_dir}/pair_bars",
            rules,
            pair_partitioning,
            by_year("ts"),
        ),
        lambda: _load_validated_bars(spark, data_dir, output_dir, rules, strict),
    )
    repaired_table = Table(spark, f"{output_dir}/repaired", pair_partitioning)
    if not repaired_table.exists():
        repaired_table.overwrite(_reconcile_stored(bars_table.read(), rules))

    upsert_bars(bars_table, landed_df)
    # Refresh every landed pair, even if unchanged: an interrupted run may have already merged its bars.
    affected_pairs_df = materialize(landed_df.select("key_name").distinct())
    repaired_table.refresh(
        bars_table,
        affected_pairs_df,
        lambda pair_bars_df: _reconcile_stored(pair_bars_df, rules),
    )
    refresh_flags_df = broadcast_if_small(
        affected_pairs_df.withColumn("refreshed", F.lit(True))
    )
    return (
        repaired_table.read()
        .join(refresh_flags_df, "key_name", "left")
        .fillna({"refreshed": False})
    )


def merge_trade_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = PAIR_BUCKETS,
    strict: bool = False,
) -> DataFrame:
    """Append new trades from the landed snapshots to the `trades` table, which is initialised from the archives.

    The merge is insert-only and reads only the trade id blocks that overlap the snapshots.
    Returns the trade counts before and after this run for each venue and pair.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    [pages_df] = read_validated_pages(spark, data_dir, ["trade"], output_dir, strict)
    trades_table = Table(
        spark,
        f"{output_dir}/trades",
        by_hash("key_name", buckets),
        by_block("trade_id", TRADE_BLOCK_BITS),
    )
    if not trades_table.exists():
        trades_table.overwrite(read_trades(spark, data_dir))
    landed_df = materialize(get_latest_page_trades(pages_df))
    new_trades_df = materialize(
        landed_df.join(trades_table.read(like=landed_df), list(TRADE_KEY), "left_anti")
    )
    trades_table.append(new_trades_df)
    return _build_merge_report(landed_df, new_trades_df, trades_table.read())


def _load_validated_bars(
    spark: SparkSession, data_dir: str, output_dir: str, rules: Rules, strict: bool
) -> DataFrame:
    [pages_df] = read_validated_pages(spark, data_dir, ["candle"], output_dir, strict)
    return materialize(parse_landed_bars(pages_df, rules))


def _reconcile_stored(bars_df: DataFrame, rules: Rules) -> DataFrame:
    """Reconcile only repairable pairs. Counting stored bars is cheap and avoids shuffling pairs `reconcile` drops."""
    pairs_df = broadcast_if_small(materialize(get_repairable_pairs(bars_df, rules)))
    return reconcile(
        bars_df.join(
            pairs_df, bars_df["key_name"].eqNullSafe(pairs_df["key_name"]), "left_semi"
        ),
        rules,
    )


def _build_merge_report(
    landed_df: DataFrame, inserted_df: DataFrame, merged_df: DataFrame
) -> DataFrame:
    group_cols = ["venue", "key_name"]
    totals_df = merged_df.groupBy(*group_cols).agg(
        F.count("*").alias("trades_after"),
        F.max("trade_id").alias("last_trade_id"),
        F.max("ts").alias("last_ts"),
    )
    for count_col, trades_df in {"inserted": inserted_df, "offered": landed_df}.items():
        totals_df = totals_df.join(
            trades_df.groupBy(*group_cols).agg(F.count("*").alias(count_col)),
            group_cols,
            "left",
        ).fillna({count_col: 0})
    return totals_df.selectExpr(
        *group_cols,
        "trades_after - inserted AS trades_before",
        "inserted",
        "offered - inserted AS already_stored",
        "trades_after",
        "last_trade_id",
        "last_ts",
    )
