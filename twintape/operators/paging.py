"""Pagination planning. A *request* is a venue, a symbol and a time range [start_at, end_at)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.functions.symbols import by_venue
from twintape.functions.times import date_of, hours, start_of_day
from twintape.operators.intervals import merge_intervals
from twintape.settings import DEFAULT_RULES, Rules


def split_into_page_windows(requests_df: DataFrame) -> DataFrame:
    """Split each request into time windows of its venue's page size.

    Adds `page_no`, `window_start` and `window_end`. The anchor paginates forwards from the start, the
    target backwards from the end, and the last window is clipped to the requested range.
    """
    start = F.col("start_at")
    end = F.col("end_at")
    page_no = F.col("page_no")
    page_span = by_venue(lambda venue: hours(venue.page_hours))
    last_page = F.call_function(
        "div", end - start - F.expr("INTERVAL '0.000001' SECOND"), page_span
    ).cast("int")
    forward_start = start + page_span * page_no
    backward_start = end - page_span * (page_no + 1)
    raw_start = by_venue(
        lambda venue: forward_start if venue.pages_forwards else backward_start
    )
    return (
        requests_df.filter(start < end)
        .withColumn("page_no", F.explode(F.sequence(F.lit(0), last_page)))
        .withColumns(
            {
                "window_start": F.greatest(raw_start, start),
                "window_end": F.least(raw_start + page_span, end),
            }
        )
    )


def merge_requests(requests_df: DataFrame) -> DataFrame:
    """Merge duplicate, overlapping or adjacent requests per venue and symbol, counting them in `requests`."""
    keys = ["venue", "symbol"]
    request_count = F.sum("requests").alias("requests")
    deduplicated_df = (
        requests_df.filter("start_at < end_at")
        .groupBy(*keys, "start_at")
        .agg(F.max("end_at").alias("end_at"), F.count("*").alias("requests"))
    )
    # Merge within each day first to limit skew, so a hot symbol's requests don't all go to one task.
    dated_df = deduplicated_df.withColumn("day", date_of("start_at"))
    daily_merged_df = merge_intervals(
        dated_df, [*keys, "day"], "start_at", "end_at", hours(0), request_count
    )
    return merge_intervals(
        daily_merged_df, keys, "start_at", "end_at", hours(0), request_count
    )


def build_backfill_windows(
    gaps_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build backfill windows that each fit one page and together cover all missing session days.

    Dates are bucketed into page-sized periods, and all gaps for a venue and pair in one period share a window.
    """
    page_days = by_venue(lambda venue: venue.page_hours // 24)
    first_day = F.unix_date("gap_start")
    last_day = F.unix_date("gap_end")
    period = F.col("period")
    start = F.greatest(first_day, period * page_days)
    end = F.least(last_day + 1, (period + 1) * page_days)

    def session_start(epoch_day: Column) -> Column:
        return start_of_day(F.date_from_unix_date(epoch_day.cast("int"))) + hours(
            rules.session_hour
        )

    return (
        gaps_df.withColumn(
            "period",
            F.explode(
                F.sequence(
                    F.floor(first_day / page_days), F.floor(last_day / page_days)
                )
            ),
        )
        .groupBy("venue", "key_name", "period")
        .agg(
            session_start(F.min(start)).alias("window_start"),
            session_start(F.max(end)).alias("window_end"),
            F.count("*").alias("gaps"),
            F.sum(end - start).alias("days_missing"),
        )
        .drop("period")
    )
