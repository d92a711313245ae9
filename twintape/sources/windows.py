"""Fetch candles by time window, using the source interface from `twintape.sources.fetch`.

Each request consists of a venue, a symbol, and the half-open interval [`window_start`, `window_end`).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.functions.symbols import by_venue, key_name, is_venue
from twintape.functions.times import epoch_ms, format_iso_time
from twintape.settings import ANCHOR, OHLCV_COLUMNS
from twintape.sources.fetch import PageSource, get_first_valid_responses
from twintape.storage.scratch import ScratchTables, staged
from twintape.storage.table import Table

WINDOW_KEY = ["venue", "symbol", "window_start", "window_end"]


def make_window_replay_source(bars: DataFrame) -> PageSource:
    """Create a source that replays recorded bars in each venue's response format."""

    def time_bucket(ts: str) -> Column:
        return F.floor(
            epoch_ms(ts) / by_venue(lambda venue: venue.page_hours * 3_600_000)
        )

    formatted_ts = F.when(is_venue(ANCHOR), epoch_ms("ts").cast("string")).otherwise(
        format_iso_time("ts")
    )
    record = F.array(
        formatted_ts, *(F.col(name).cast("string") for name in OHLCV_COLUMNS)
    )
    recorded_bars = bars.select(
        "venue",
        "key_name",
        time_bucket("ts").alias("period"),
        "ts",
        record.alias("record"),
    )

    def replay_responses(windows: DataFrame) -> DataFrame:
        # A window overlaps at most two page-sized time buckets, which turns the range join into an equi-join.
        buckets = F.explode(
            F.sequence(time_bucket("window_start"), time_bucket("window_end"))
        )
        requests = windows.withColumns(
            {
                "key_name": by_venue(lambda venue: key_name("symbol", venue)),
                "period": buckets,
            }
        )
        is_in_window = (F.col("window_start") <= F.col("ts")) & (
            F.col("ts") < F.col("window_end")
        )
        records = F.sort_array(
            F.collect_list(F.when(is_in_window, F.struct("ts", "record")))
        )["record"]
        grouped = requests.join(
            recorded_bars, ["venue", "key_name", "period"], "left"
        ).groupBy(*WINDOW_KEY)
        return grouped.agg(F.lit(0).alias("attempt"), F.to_json(records).alias("body"))

    return replay_responses


def ingest_windows(
    windows: DataFrame,
    source: PageSource,
    landing: Table,
    stop_at_short_page: bool = False,
) -> DataFrame:
    """Fetch each window missing from the `landing` table once, and append the valid responses as candle pages.

    With `stop_at_short_page`, the windows of each `request_id` are fetched in `page_no` order, stopping after
    the first short or failed page. Returns the requested windows with the bar count of each response in `bars`,
    which is null if the response was missing or malformed.
    """
    scratch = ScratchTables()
    if not stop_at_short_page:
        return scratch.store(
            _fetch_missing_windows(
                windows.select(*WINDOW_KEY).distinct(), source, landing
            )
        )
    results = scratch.store(
        _fetch_missing_windows(windows.filter("page_no = 0"), source, landing)
    )
    for page_no in count(1):
        prev_page_full = (F.col("page_no") == page_no - 1) & (
            F.col("bars") >= by_venue(lambda venue: venue.bars_per_page)
        )
        next_windows = windows.filter(F.col("page_no") == page_no).join(
            results.filter(prev_page_full), "request_id", "left_semi"
        )
        if next_windows.isEmpty():
            return results.groupBy(*WINDOW_KEY).agg(F.max("bars").alias("bars"))
        results = scratch.supersede(
            results,
            results.unionByName(_fetch_missing_windows(next_windows, source, landing)),
        )


def _fetch_missing_windows(
    windows: DataFrame, source: PageSource, landing: Table
) -> DataFrame:
    """Ingest missing windows and return `windows` with `bars` added. Pages ingested later get a higher `page_no`."""
    missing = windows.select(*WINDOW_KEY).distinct()
    if landing.exists():
        missing = missing.join(landing.read(), WINDOW_KEY, "left_anti")
    # Materialize the attempts first so that a downstream failure does not call the source again.
    with staged(source(missing)) as attempts:
        responses = get_first_valid_responses(attempts, WINDOW_KEY).filter(
            F.isnotnull("bars")
        )
        landing.append(
            responses.withColumns(
                {
                    "page_id": F.xxhash64(*WINDOW_KEY),
                    "page_no": F.lit(landing.version()),
                }
            )
        )
    return windows.join(landing.read().select(*WINDOW_KEY, "bars"), WINDOW_KEY, "left")
