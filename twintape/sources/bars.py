"""Read and parse bars from the archives and from candle pages.

The bar schema is key_name, ts, open, high, low, close and volume. On the anchor `ts` is the bar's start; on the
target, a bar that starts in the session hour is normalised to hour 0. Records without a timestamp between 1970
and 9999 are dropped, except that the target's archive allows earlier years. Venues deliver each bar many times,
so the functions that return raw records keep all duplicates, along with the precedence columns for deduplication.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.functions.columns import evaluate_once
from twintape.functions.numbers import finite, parse_number, parse_whole_number
from twintape.functions.symbols import key_name
from twintape.functions.times import (
    from_epoch_ms,
    hours,
    normalise_session_timestamp,
    parse_iso_time,
)
from twintape.operators.ranking import get_latest_records
from twintape.operators.reshape import union_venues
from twintape.settings import ANCHOR, DEFAULT_RULES, TARGET, OHLCV_COLUMNS, Rules, Venue
from twintape.sources.pages import PAGE_PRECEDENCE, explode_page_records
from twintape.sources.tables import read_table

ARCHIVE_PRECEDENCE = ("page_no", "bar_id")


def parse_archived_bars(
    records_df: DataFrame, venue: Venue, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse a venue's archived records into typed bars."""
    if venue == ANCHOR:
        start_ts = from_epoch_ms("time_ms")
        ohlcv_cols = [finite(name) for name in OHLCV_COLUMNS]
    else:
        start_ts = evaluate_once(parse_iso_time("time_iso", any_year=True))
        ohlcv_cols = [parse_number(name) for name in OHLCV_COLUMNS]
    return _to_typed_bars(
        records_df, venue, rules, start_ts, ohlcv_cols, ARCHIVE_PRECEDENCE
    )


def archived_bars(
    records_df: DataFrame, venue: Venue, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate a venue's archived bars, keeping the latest record for each pair and timestamp."""
    if venue == ANCHOR:
        bars_df = _deduplicate_by_session(records_df, venue.bar_hours, rules)
    else:
        bars_df = get_latest_records(records_df, ["key_name", "ts"], ARCHIVE_PRECEDENCE)
    return bars_df.drop(*ARCHIVE_PRECEDENCE)


def parse_bar_pages(
    pages_df: DataFrame, venue: Venue, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse a venue's candle pages into typed bars. Each record is [time, open, high, low, close, volume]."""
    time_col, *ohlcv_cols = (
        F.get("record", index) for index in range(1 + len(OHLCV_COLUMNS))
    )
    if venue == ANCHOR:
        time_col = parse_whole_number(time_col)
        start_ts = from_epoch_ms("time")
    else:
        time_col = parse_iso_time(time_col)
        start_ts = F.col("time")
    records_df = explode_page_records(pages_df, "candle", venue).withColumn(
        "time", evaluate_once(time_col)
    )
    return _to_typed_bars(
        records_df,
        venue,
        rules,
        start_ts,
        [parse_number(column) for column in ohlcv_cols],
        PAGE_PRECEDENCE,
    )


def get_latest_page_bars(
    pages_df: DataFrame, venue: Venue, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest record for each bar in a venue's candle pages, with its source `page_id`."""
    bars_df = get_latest_records(
        parse_bar_pages(pages_df, venue, rules), ["key_name", "ts"], PAGE_PRECEDENCE
    )
    return bars_df.drop("page_no", "record_no")


def parse_all_bar_pages(pages_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse and union both venues' candle pages, adding a `venue` column."""
    return union_venues(
        parse_bar_pages(pages_df, ANCHOR, rules),
        parse_bar_pages(pages_df, TARGET, rules),
    )


def read_bar_records(
    spark: SparkSession, data_dir: str, venue: Venue, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read a venue's bar archive, including duplicates."""
    return parse_archived_bars(
        read_table(spark, data_dir, f"{venue.name}_bars"), venue, rules
    )


def read_bars(
    spark: SparkSession, data_dir: str, venue: Venue, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read a venue's bar archive, keeping the latest record for each bar."""
    return archived_bars(read_bar_records(spark, data_dir, venue, rules), venue, rules)


def _deduplicate_by_session(
    records_df: DataFrame, bar_hours: int, rules: Rules
) -> DataFrame:
    """Deduplicate like `get_latest_records`, but aggregate each session into one row with a slot per bar.

    This keeps a session's bars in one partition, so resampling them needs no second full shuffle. A bar that is
    not aligned to the bar interval has a different `first_slot`, and is therefore grouped separately.
    """
    bar_interval = hours(bar_hours)
    slot = (F.hour(F.col("ts") - hours(rules.session_hour)) / bar_hours).cast("int")
    record_sql = f"struct({', '.join((*ARCHIVE_PRECEDENCE, *OHLCV_COLUMNS))})"
    latest_per_slot = (
        F.expr(f"max({record_sql}) FILTER (WHERE slot = {slot_index})")
        for slot_index in range(24 // bar_hours)
    )
    return (
        records_df.withColumn("slot", slot)
        .groupBy(
            "key_name", (F.col("ts") - F.col("slot") * bar_interval).alias("first_slot")
        )
        .agg(F.array(*latest_per_slot).alias("winners"))
        .select(
            "key_name", "first_slot", F.posexplode("winners").alias("slot", "winner")
        )
        .filter(F.isnotnull("winner"))
        .select(
            "key_name",
            (F.col("first_slot") + F.col("slot") * bar_interval).alias("ts"),
            "winner.*",
        )
    )


def _to_typed_bars(
    records_df: DataFrame,
    venue: Venue,
    rules: Rules,
    start_ts: Column,
    ohlcv_cols: list[Column],
    precedence_cols: tuple[str, ...],
) -> DataFrame:
    aliased_cols = [
        column.alias(name)
        for column, name in zip(ohlcv_cols, OHLCV_COLUMNS, strict=True)
    ]
    bars_df = records_df.select(
        key_name("symbol", venue), start_ts.alias("ts"), *aliased_cols, *precedence_cols
    )
    bars_df = bars_df.filter(F.isnotnull("ts"))
    return (
        bars_df
        if venue == ANCHOR
        else bars_df.withColumn(
            "ts", normalise_session_timestamp("ts", rules.session_hour)
        )
    )
