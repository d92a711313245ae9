"""CSV export jobs. Each run publishes all its files atomically as one version."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.functions.columns import quoted_col
from twintape.functions.symbols import by_venue, is_known_venue, key_name
from twintape.operators import pairs, panel
from twintape.operators.align import align, join_venues, round_candle_values
from twintape.operators.ranking import get_latest_records, get_top_n_per_key
from twintape.operators.repair import repair_prices
from twintape.operators.resample import resample_paired, trim_tail
from twintape.operators.trades import latest_first_order, round_amounts
from twintape.plans.inputs import (
    read_daily_candles,
    parse_daily_candles,
    filter_pages_by_pairs,
    read_current_symbols,
)
from twintape.session import run_concurrently
from twintape.settings import (
    ANCHOR,
    DEFAULT_RULES,
    DEFAULT_SEED,
    PANEL_PAIRS,
    TARGET,
    VENUES,
    Rules,
    Venue,
)
from twintape.sources.catalogues import current_symbols
from twintape.sources.pages import PAGE_KINDS, PAGE_PRECEDENCE, check_pages, read_pages
from twintape.sources.quarantine import read_validated_pages, quarantine_malformed_pages
from twintape.sources.records import flat_records, with_flat_records
from twintape.sources.trades import (
    IDENTITY_FIELDS,
    extract_declared_trades,
    parse_native_trades,
    parse_trade_time,
)
from twintape.storage import csv_files
from twintape.storage.editions import VersionedOutput
from twintape.storage.scratch import materialize, materialize_all, resolve_output_folder

_MATCH_FIELDS = {"match.engine": "string", "match.lane": "bigint"}
DECLARED_FIELDS = {
    ANCHOR: {"price": "double", "qty": "double", **_MATCH_FIELDS},
    TARGET: {"price": "double", "size": "double", **_MATCH_FIELDS},
}


def reconciled_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    count: int = PANEL_PAIRS,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run the end-to-end reconciliation on the landed responses, and publish its CSV files.

    Samples `count` pairs with enough shared history, and publishes `pairs`, `panel`, `anchor_trades` and
    `target_trades` under `reconciliation`. Returns the published panel, unpivoted to one row per day and sampled pair.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    catalogues, candle_pages, trade_pages = read_validated_pages(
        spark, data_dir, PAGE_KINDS, output_dir, strict
    )
    symbols, aligned = materialize_all(
        current_symbols(catalogues), align(*parse_daily_candles(candle_pages, rules))
    )
    sampled_keys, repaired = _sample_and_repair(symbols, aligned, count, seed, rules)
    trade_pages = trade_pages.filter(
        by_venue(lambda venue: key_name("symbol", venue)).isin(sampled_keys)
    )

    export = VersionedOutput(spark, f"{output_dir}/reconciliation")
    with export.publish() as staging:

        def write_trades(venue: Venue) -> None:
            csv_files.write_trades(
                _build_trade_snapshot(trade_pages, venue),
                venue,
                f"{staging.path}/{venue.name}_trades",
            )

        run_concurrently(
            spark,
            lambda: csv_files.write_pairs(
                pairs.common_pairs(symbols), f"{staging.path}/pairs"
            ),
            lambda: csv_files.write_panel(
                panel.pivot_panel(repaired, sampled_keys),
                sampled_keys,
                f"{staging.path}/panel",
            ),
            *(partial(write_trades, venue) for venue in VENUES),
        )
    return panel.unpivot_panel(
        csv_files.read_panel(spark, f"{export.current()}/panel", count), sampled_keys
    )


def build_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    count: int = PANEL_PAIRS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish `panel`, a wide CSV file of repaired candles from the archives for `count` sampled pairs.

    Returns the published rows: one per day common to all sampled pairs, with each pair's columns suffixed by its
    position in the sample.
    """
    inputs = materialize_all(
        read_current_symbols(spark, data_dir),
        align(*read_daily_candles(spark, data_dir, rules)),
    )
    sampled_keys, repaired = _sample_and_repair(*inputs, count, seed, rules)
    export = VersionedOutput(spark, f"{resolve_output_folder(spark, output_dir)}/panel")
    with export.publish() as staging:
        csv_files.write_panel(
            panel.pivot_panel(repaired, sampled_keys),
            sampled_keys,
            f"{staging.path}/csv",
        )
    return panel.label_pairs(
        csv_files.read_panel(spark, f"{export.current()}/csv", count), sampled_keys
    )


def common_pairs_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish `pairs`, a CSV file of the pairs currently listed on both venues, with each venue's symbol.

    Returns the published rows. Includes ambiguous matches such as AB/CD with A-BCD, which the other jobs exclude.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    [catalogues] = read_validated_pages(
        spark, data_dir, ["catalogue"], output_dir, strict
    )
    export = VersionedOutput(spark, f"{output_dir}/pairs")
    with export.publish() as staging:
        csv_files.write_pairs(
            pairs.common_pairs(current_symbols(catalogues)), f"{staging.path}/csv"
        )
    return csv_files.read_pairs(spark, f"{export.current()}/csv")


def anchor_trades_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish `anchor_trades`: a CSV file per pair with the latest 1000 trades in the anchor's pages.

    The files keep the venue's field names and order, with amounts to eight decimals. Returns the published rows.
    """
    return _export_trades(
        spark, data_dir, resolve_output_folder(spark, output_dir), ANCHOR, strict
    )


def target_trades_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish `target_trades`: a CSV file per pair with the latest 100 trades in the target's pages.

    The files keep the venue's field names and order, with amounts to eight decimals. Returns the published rows.
    """
    return _export_trades(
        spark, data_dir, resolve_output_folder(spark, output_dir), TARGET, strict
    )


def declared_trades_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Mapping[Venue, Mapping[str, str]] = DECLARED_FIELDS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish `declared_trades`: all landed trades as CSV per venue and pair, using a caller-defined schema.

    `fields` maps each venue's field names (dot notation if nested) to their types. A value that can't be cast to
    its type is left empty and counted in `misfits`. Returns the published rows, with dots in column names replaced
    by `_` and the target's `size` renamed to `qty`.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    pages = with_flat_records(read_pages(spark, data_dir, "trade"))
    is_malformed = F.isnull("records") | ~is_known_venue()
    pages = materialize(pages.withColumn("body", F.when(is_malformed, F.col("body"))))
    quarantine_malformed_pages(
        [check_pages(pages.filter(is_malformed), "trade")], output_dir, strict
    )

    trades_by_venue = {
        venue: extract_declared_trades(
            flat_records(pages), venue, fields.get(venue, {})
        )
        for venue in VENUES
    }
    export = VersionedOutput(spark, f"{output_dir}/declared_trades")
    with export.publish() as staging:
        for venue, trades in trades_by_venue.items():
            id_field, _ = IDENTITY_FIELDS[venue]
            csv_files.write_declared_trades(
                trades, id_field, f"{staging.path}/{venue.name}"
            )
    anchor, target = (
        _to_common_schema(
            csv_files.read_declared_trades(
                spark, trades.schema, f"{export.current()}/{venue.name}"
            ),
            venue,
        )
        for venue, trades in trades_by_venue.items()
    )
    return anchor.unionByName(
        target.withColumnRenamed("size", "qty"), allowMissingColumns=True
    )


def full_history_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unsettled_days: int = 2,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Publish `histories`: a CSV file per common pair with both venues' unrepaired candles.

    Each file has a row for every day from the first day of either venue, excluding the last `unsettled_days`,
    which the venues may still revise. Returns the published rows.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    catalogues, candle_pages = read_validated_pages(
        spark, data_dir, ["catalogue", "candle"], output_dir, strict
    )
    common_pairs = materialize(pairs.unambiguous_pairs(current_symbols(catalogues)))
    daily_candles = resample_paired(
        join_venues(
            *parse_daily_candles(
                filter_pages_by_pairs(candle_pages, common_pairs), rules
            )
        ),
        ["day"],
    )
    settled = trim_tail(
        round_candle_values(daily_candles.withColumnRenamed("period_start", "day")),
        unsettled_days,
    )

    export = VersionedOutput(spark, f"{output_dir}/histories")
    with export.publish() as staging:
        csv_files.write_histories(
            settled.join(common_pairs, "key_name"), f"{staging.path}/csv"
        )
    return csv_files.read_histories(spark, f"{export.current()}/csv")


def _export_trades(
    spark: SparkSession, data_dir: str, output_dir: str, venue: Venue, strict: bool
) -> DataFrame:
    [pages] = read_validated_pages(
        spark, data_dir, ["trade"], output_dir, strict, venue
    )
    export = VersionedOutput(spark, f"{output_dir}/{venue.name}_trades")
    with export.publish() as staging:
        csv_files.write_trades(
            _build_trade_snapshot(pages, venue), venue, f"{staging.path}/csv"
        )
    return csv_files.read_trades(spark, venue, f"{export.current()}/csv")


def _build_trade_snapshot(pages: DataFrame, venue: Venue) -> DataFrame:
    """Return each pair's latest deduplicated trades from a venue's pages, in the venue's native schema."""
    trades = get_latest_records(
        parse_native_trades(pages, venue), ["key_name", "trade_id"], PAGE_PRECEDENCE
    )
    return round_amounts(
        get_top_n_per_key(
            trades, ["key_name"], latest_first_order(), venue.recent_trades, "recency"
        )
    )


def _to_common_schema(trades: DataFrame, venue: Venue) -> DataFrame:
    id_field, time_field = IDENTITY_FIELDS[venue]
    declared_names = (
        name
        for name in trades.columns
        if name not in ("key_name", id_field, time_field)
    )
    declared_cols = (
        quoted_col(name).alias(name.replace(".", "_")) for name in declared_names
    )
    identity_cols = [
        "key_name",
        F.col(id_field).alias("trade_id"),
        parse_trade_time(time_field, venue).alias("ts"),
    ]
    return trades.select(
        F.lit(venue.name).alias("venue"), *identity_cols, *declared_cols
    )


def _sample_and_repair(
    symbols: DataFrame, aligned: DataFrame, count: int, seed: int, rules: Rules
) -> tuple[list[str], DataFrame]:
    """Return the sampled key names in order, and their repaired candles. `aligned` is materialized sorted by pair."""
    sampled_pairs = pairs.draw_accepted(
        pairs.eligibility(symbols, aligned, rules), count, seed
    )
    key_names = [
        name
        for _, name in sorted(sampled_pairs.select("draw_no", "key_name").collect())
    ]
    return key_names, repair_prices(
        aligned.filter(F.col("key_name").isin(key_names)), rules
    )
