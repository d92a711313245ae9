"""Backfill historical data by pagination or by time window."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.functions.symbols import by_venue, is_known_venue, key_name
from twintape.operators.paging import (
    merge_requests,
    split_into_page_windows,
    build_backfill_windows,
)
from twintape.operators.quality import get_covered_days
from twintape.operators.reshape import union_venues
from twintape.plans.candles import calendar_gaps
from twintape.plans.stored_bars import (
    get_or_create_bar_table,
    parse_landed_bars,
    upsert_bars,
)
from twintape.settings import DEFAULT_RULES, VENUES, Rules
from twintape.sources import fetch
from twintape.sources.fetch import HISTORY_KEY, PageSource, PagingConfig
from twintape.sources.pages import read_pages
from twintape.sources.tables import read_table
from twintape.sources.windows import (
    WINDOW_KEY,
    ingest_windows,
    make_window_replay_source,
)
from twintape.storage.scratch import materialize, resolve_output_folder
from twintape.storage.table import Table, by_month, by_value

DEFAULT_PAGING = PagingConfig()


def plan_backfill_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each backfill request into page-sized time windows, one per API call.

    One row per request and page, from `window_start` up to `window_end`. Requests with an invalid range or an
    unknown venue are dropped.
    """
    windows = split_into_page_windows(read_table(spark, data_dir, "backfill_requests"))
    return windows.select(
        "request_id", "page_no", "venue", "symbol", "window_start", "window_end"
    )


def merged_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping backfill requests and split them into pages, so that each time range is fetched once.

    `stretch_start` identifies the merged range that a page belongs to, and `requests` counts the requests in it.
    """
    windows = split_into_page_windows(
        merge_requests(read_table(spark, data_dir, "backfill_requests"))
    )
    return windows.selectExpr(
        "venue",
        "symbol",
        "start_at AS stretch_start",
        "requests",
        "page_no",
        "window_start",
        "window_end",
    )


def gap_refetch_plan(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Plan the pages needed to backfill the archives' missing days, with nearby gaps sharing one page."""
    return _build_gap_windows(
        spark, data_dir, calendar_gaps(spark, data_dir, rules=rules), rules
    )


def window_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: PageSource | None = None,
    *,
    stop_at_short_page: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch the windows from `plan_backfill_pages` and `gap_refetch_plan`, and upsert their bars into the `bars` table.

    Without a `source`, the recorded candle pages are replayed. Raw responses are stored in the `landed_windows`
    table, and a restart skips windows already there. Windows without a valid response are written to
    `failed_windows`. Returns one row per venue and pair with a window, reporting what was fetched, what this run
    changed, and how many of the archives' missing days have been recovered.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    source = source or make_window_replay_source(
        materialize(parse_landed_bars(read_pages(spark, data_dir, "candle"), rules))
    )
    gaps = materialize(calendar_gaps(spark, data_dir, rules=rules))
    gap_windows = _build_gap_windows(spark, data_dir, gaps, rules).select(
        *WINDOW_KEY, F.lit(0).alias("page_no")
    )
    windows = materialize(
        plan_backfill_pages(spark, data_dir).unionByName(
            gap_windows, allowMissingColumns=True
        )
    )

    landing_table = Table(spark, f"{output_dir}/landed_windows", by_value("venue"))
    fetch_results = ingest_windows(windows, source, landing_table, stop_at_short_page)
    failures = fetch_results.filter(F.isnull("bars")).select(*WINDOW_KEY)
    Table(spark, f"{output_dir}/failed_windows", by_value("venue")).overwrite(failures)

    bar_table = get_or_create_bar_table(
        spark, data_dir, f"{output_dir}/bars", rules, by_month("ts")
    )
    change_type = upsert_bars(
        bar_table, materialize(parse_landed_bars(landing_table.read(), rules))
    )
    return _build_backfill_report(
        fetch_results, bar_table.read().withColumn("change", change_type), gaps, rules
    )


def candle_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    paging: PagingConfig = DEFAULT_PAGING,
) -> DataFrame:
    """Run the backfill by replaying the recorded candle pages instead of calling the venues.

    One row per venue and symbol: the `ingest_histories` report, plus `pages_beyond`, the number of valid recorded
    pages past the point where pagination stopped.
    """
    pages = read_pages(spark, data_dir, "candle").filter(is_known_venue())
    histories = pages.select(*HISTORY_KEY).distinct()
    report = ingest_histories(
        histories,
        fetch.make_replay_source(pages),
        resolve_output_folder(spark, output_dir),
        paging,
    )

    unfetched = (
        fetch.pages_to_attempts(pages)
        .join(report, HISTORY_KEY)
        .filter("page_no >= pages_landed")
    )
    unfetched_counts = (
        fetch.get_first_valid_responses(unfetched)
        .groupBy(*HISTORY_KEY)
        .agg(F.count("bars").alias("pages_beyond"))
    )
    return report.join(unfetched_counts, HISTORY_KEY, "left").fillna(
        {"pages_beyond": 0}
    )


def ingest_histories(
    histories: DataFrame,
    source: PageSource,
    output_dir: str,
    paging: PagingConfig = DEFAULT_PAGING,
) -> DataFrame:
    """Fetch the candle history of each venue and symbol in `histories` from `source`.

    Raw responses are stored in the `landed_pages` table, which can be read like any other candle pages. A restart
    resumes after the last stored page. Requests that failed in this run are written to `failed_requests`. Returns
    the cumulative page and bar counts and the stop reason for each history.
    """
    spark = histories.sparkSession
    landing_table = Table(spark, f"{output_dir}/landed_pages", by_value("venue"))
    paging_state = fetch.paginate_histories(histories, source, landing_table, paging)

    failures = paging_state.filter("stop_reason = 'failed'").selectExpr(
        *HISTORY_KEY, "next_page AS page_no"
    )
    Table(spark, f"{output_dir}/failed_requests", by_value("venue")).overwrite(failures)

    bar_counts = (
        landing_table.read().groupBy(*HISTORY_KEY).agg(F.sum("bars").alias("bars"))
    )
    return paging_state.join(bar_counts, HISTORY_KEY, "left").selectExpr(
        *HISTORY_KEY,
        "bigint(next_page) AS pages_landed",
        "coalesce(bars, 0) AS bars_landed",
        "stop_reason",
    )


def _build_gap_windows(
    spark: SparkSession, data_dir: str, gaps: DataFrame, rules: Rules
) -> DataFrame:
    symbol_dfs = (
        read_table(spark, data_dir, f"{venue.name}_bars").select(
            "symbol", key_name("symbol", venue)
        )
        for venue in VENUES
    )
    return (
        union_venues(*symbol_dfs)
        .distinct()
        .join(build_backfill_windows(gaps, rules), ["venue", "key_name"])
        .drop("key_name")
    )


def _build_backfill_report(
    fetch_results: DataFrame, merged_bars: DataFrame, gaps: DataFrame, rules: Rules
) -> DataFrame:
    feed_key = ["venue", "key_name"]
    keyed_results = fetch_results.withColumn(
        "key_name", by_venue(lambda venue: key_name("symbol", venue))
    )
    fetch_stats = keyed_results.groupBy(*feed_key).agg(
        F.count("*").alias("windows"),
        F.count_if(F.zeroifnull("bars") == 0).alias("empty_windows"),
        F.sum("bars").alias("bars_fetched"),
    )
    change_counts = (
        F.count_if(F.col("change") == change).alias(change)
        for change in ("inserted", "updated")
    )
    upsert_stats = merged_bars.groupBy(*feed_key).agg(
        *change_counts, F.count("*").alias("bars_after")
    )
    missing_days = gaps.select(
        *feed_key, F.explode(F.sequence("gap_start", "gap_end")).alias("day")
    )
    recovered_days = missing_days.join(
        get_covered_days(merged_bars.filter("merge_no > 0"), rules),
        [*feed_key, "day"],
        "left_semi",
    )
    recovery_stats = recovered_days.groupBy(*feed_key).agg(
        F.count("*").alias("days_recovered")
    )
    return reduce(
        lambda acc, df: acc.join(df, feed_key, "left"),
        (fetch_stats, upsert_stats, recovery_stats),
    ).fillna(0)
