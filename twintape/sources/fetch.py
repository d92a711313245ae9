"""Paginated fetching of candle histories from a caller-supplied source.

A *source* takes requests, such as (venue, symbol, page_no), and returns one row per attempt: the request
columns, an increasing `attempt` number and the response `body`. A page that doesn't exist has no attempts.
Page requests also include `min_bars`: once a page has fewer bars than this, later pages are ignored.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.functions.symbols import by_venue
from twintape.settings import ANCHOR
from twintape.sources.pages import BODY_SCHEMAS, parse_bodies
from twintape.storage.scratch import materialize
from twintape.storage.table import Table

PageSource = Callable[[DataFrame], DataFrame]
FetchPage = Callable[..., str | None]

HISTORY_KEY = ["venue", "symbol"]
REQUEST_KEY = [*HISTORY_KEY, "page_no"]


@dataclass(frozen=True)
class PagingConfig:
    """Pagination settings for fetching candle histories.

    All histories are fetched together in batches (waves), each four times the size of the last, so a long
    history takes few Spark jobs. Pages fetched beyond the end of a history are discarded. With both batch
    sizes set to 1, each page is requested only after the previous response has arrived.

    Attributes:
        stop_at_short_page: end a history at its first partial page. A single missing bar also produces
            a partial page, so disable this for sources that can signal the true end of a history.
    """

    stop_at_short_page: bool = True
    first_wave: int = 1
    largest_wave: int = 1024

    def __post_init__(self) -> None:
        if not 1 <= self.first_wave <= self.largest_wave:
            raise ValueError("first_wave must be from 1 to largest_wave")


def make_replay_source(pages_df: DataFrame) -> PageSource:
    """Create a source that replays recorded pages in the order they landed."""
    attempts_df = pages_to_attempts(pages_df)
    return lambda requests_df: attempts_df.join(requests_df, REQUEST_KEY, "left_semi")


def pages_to_attempts(pages_df: DataFrame) -> DataFrame:
    """Convert landed pages to attempt rows, using `page_id` as the attempt number."""
    return pages_df.select(*REQUEST_KEY, F.col("page_id").alias("attempt"), "body")


def make_function_source(
    fetch: FetchPage, connections: int, tries: int = 3
) -> PageSource:
    """Create a source that calls `fetch` with each request's columns, using at most `connections` concurrent tasks.

    The call is `fetch(venue, symbol, page_no)` for pages and `fetch(venue, symbol, window_start, window_end)` for
    windows. Each history's pages are requested in order, stopping at the page that ends the history.

    `fetch` returns the response body, or None if the page doesn't exist. It is retried after an `OSError` or
    a body that isn't an array of bars, and also when Spark reruns a task, so it must be idempotent.
    """

    def fetch_with_retries(request: dict) -> Iterator[str | None]:
        for _ in range(tries):
            try:
                body = fetch(*request.values())
            except OSError:
                yield None
                continue
            if body is None:
                return
            yield body
            if _count_bars(body) >= 0:
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finished_key = None
        for batch in batches:
            fields = [field for field in batch.schema if field.name != "min_bars"]
            schema = pa.schema(
                [*fields, ("attempt", pa.int64()), ("body", pa.string())]
            )
            for request in batch.to_pylist():
                history_key = [request[name] for name in HISTORY_KEY]
                min_bars = request.pop("min_bars", None)
                if history_key == finished_key:
                    continue
                bodies = list(fetch_with_retries(request))
                if (
                    min_bars is not None
                    and max(map(_count_bars, bodies), default=-1) < min_bars
                ):
                    finished_key = history_key
                attempts = [
                    {**request, "attempt": attempt_no, "body": body}
                    for attempt_no, body in enumerate(bodies)
                ]
                yield pa.RecordBatch.from_pylist(attempts, schema)

    def source(requests_df: DataFrame) -> DataFrame:
        sorted_requests_df = requests_df.repartition(
            connections, *HISTORY_KEY
        ).sortWithinPartitions(*requests_df.columns)
        key_ddl = requests_df.drop("min_bars").schema.toDDL()
        return sorted_requests_df.mapInArrow(
            fetch_partition, f"{key_ddl}, attempt bigint, body string"
        )

    return source


def get_first_valid_responses(
    attempts_df: DataFrame, key_cols: Sequence[str] = tuple(REQUEST_KEY)
) -> DataFrame:
    """Return the `body` and `bars` count of each attempted request's first valid response, or nulls if it has none."""
    parsed_df = parse_bodies(attempts_df, BODY_SCHEMAS["candle", ANCHOR]).withColumn(
        "bars", F.array_size("records")
    )
    first_valid_response = F.min_by(
        F.struct("body", "bars"), F.when(F.isnotnull("bars"), F.col("attempt"))
    )
    return (
        parsed_df.groupBy(*key_cols)
        .agg(first_valid_response.alias("answer"))
        .select(*key_cols, "answer.*")
    )


def paginate_histories(
    histories_df: DataFrame,
    source: PageSource,
    landing_table: Table,
    paging: PagingConfig,
) -> DataFrame:
    """Fetch candle pages for each venue and symbol into `landing_table`, resuming after the last landed page.

    Returns each history's `next_page` (the first page not yet landed) and its `stop_reason`: 'short_page',
    'failed' if every attempt at the next page failed, or 'no_page' if that page doesn't exist.
    """
    cursors_df = materialize(_get_resume_cursors(histories_df, landing_table, paging))
    finished_dfs, batch_size = [], paging.first_wave
    while True:
        finished_dfs.append(cursors_df.filter(F.isnotnull("stop_reason")))
        pending_df = cursors_df.filter(F.isnull("stop_reason"))
        # If the landing table is missing, run one batch to create it even when there are no histories.
        if landing_table.exists() and pending_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        page_no = F.explode(
            F.sequence("next_page", F.col("next_page") + (batch_size - 1))
        ).alias("page_no")
        responses_df = materialize(
            _fetch_responses(pending_df.select(*HISTORY_KEY, page_no), source, paging)
        )
        cursors_df = materialize(_advance_cursors(responses_df))
        accepted_pages_df = (
            responses_df.drop("stop_reason")
            .join(cursors_df, HISTORY_KEY)
            .filter("page_no < next_page")
        )
        landing_table.append(
            accepted_pages_df.select(
                F.xxhash64(*REQUEST_KEY).alias("page_id"), *REQUEST_KEY, "body", "bars"
            )
        )
        batch_size = min(4 * batch_size, paging.largest_wave)


def _get_resume_cursors(
    histories_df: DataFrame, landing_table: Table, paging: PagingConfig
) -> DataFrame:
    """Return each history's resume cursor. Landed pages are contiguous, so the last page determines it."""
    if not landing_table.exists():
        return histories_df.selectExpr(
            *HISTORY_KEY, "0 AS next_page", "string(NULL) AS stop_reason"
        )
    last_pages_df = (
        landing_table.read()
        .groupBy(*HISTORY_KEY)
        .agg(
            (F.max("page_no") + 1).alias("next_page"),
            F.max_by("bars", "page_no").alias("bars"),
        )
    )
    return histories_df.join(last_pages_df, HISTORY_KEY, "left").select(
        *HISTORY_KEY,
        F.zeroifnull("next_page").alias("next_page"),
        _short_page_stop_reason(paging).alias("stop_reason"),
    )


def _fetch_responses(
    requests_df: DataFrame, source: PageSource, paging: PagingConfig
) -> DataFrame:
    """Return each request with its response, and a `stop_reason` if it would end pagination for its history."""
    attempts_df = source(requests_df.withColumn("min_bars", _min_bars(paging)))
    responses_df = get_first_valid_responses(attempts_df).withColumn(
        "attempted", F.lit(True)
    )
    stop_reason = (
        _short_page_stop_reason(paging)
        .when(F.isnull("attempted"), "no_page")
        .when(F.isnull("bars"), "failed")
    )
    return (
        requests_df.join(responses_df, REQUEST_KEY, "left")
        .withColumn("stop_reason", stop_reason)
        .drop("attempted")
    )


def _advance_cursors(responses_df: DataFrame) -> DataFrame:
    """Advance each history's cursor to its first stop condition in the batch, or past the batch if it has none."""
    page_no = F.col("page_no")
    cursor = F.struct(
        F.when(F.isnull("bars"), page_no).otherwise(page_no + 1).alias("next_page"),
        "stop_reason",
    )
    first_stop_cursor = F.min_by(cursor, F.when(F.isnotnull("stop_reason"), page_no))
    cursors_df = responses_df.groupBy(*HISTORY_KEY).agg(
        F.coalesce(first_stop_cursor, F.max_by(cursor, page_no)).alias("cursor")
    )
    return cursors_df.select(*HISTORY_KEY, "cursor.*")


def _min_bars(paging: PagingConfig) -> Column:
    return by_venue(
        lambda venue: venue.bars_per_page if paging.stop_at_short_page else 0
    )


def _short_page_stop_reason(paging: PagingConfig) -> Column:
    return F.when(F.col("bars") < _min_bars(paging), "short_page")


def _count_bars(body: str | None) -> int:
    """Return the number of bars in `body`, or -1 if it is not a JSON array of arrays."""
    try:
        bars = json.loads(body or "")
    except ValueError:
        return -1
    return (
        len(bars)
        if isinstance(bars, list) and all(isinstance(bar, list) for bar in bars)
        else -1
    )
