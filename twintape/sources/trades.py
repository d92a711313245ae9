"""Parse typed trades from the archives and from trade pages.

The normalized schema is venue, key_name, trade_id, ts, price, qty and the taker's side. Venues deliver
the same trade many times, so the output of the `parse_*` functions can contain duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.functions.columns import evaluate_once
from twintape.functions.numbers import finite, parse_number, parse_whole_number
from twintape.functions.symbols import key_name, is_venue
from twintape.functions.times import from_epoch_ms, parse_iso_time
from twintape.operators.ranking import get_latest_records
from twintape.operators.reshape import union_venues
from twintape.settings import ANCHOR, TARGET, TRADE_KEY, VENUES, Venue
from twintape.sources.pages import PAGE_PRECEDENCE, explode_page_records
from twintape.sources.tables import read_table

# Names and types of each venue's trade id and timestamp fields.
IDENTITY_FIELDS = {
    ANCHOR: {"id": "bigint", "time": "bigint"},
    TARGET: {"trade_id": "bigint", "timestamp": "string"},
}

_FIELD_PARSERS = {
    "string": lambda text: F.nullif(text, F.lit("")),
    "double": parse_number,
    "bigint": parse_whole_number,
    "boolean": lambda text: F.when(text.isin("true", "false"), text == "true"),
}


def parse_archived_trades(
    anchor_records: DataFrame, target_records: DataFrame
) -> DataFrame:
    """Normalize and union both trade archives. `ts` is null for records without a valid timestamp."""
    amounts = [finite("price").alias("price"), finite("qty").alias("qty")]
    anchor = anchor_records.select(
        "key_name",
        "trade_id",
        from_epoch_ms("time_ms").alias("ts"),
        *amounts,
        _taker_side(ANCHOR),
    )
    target = target_records.select(
        "key_name",
        "trade_id",
        parse_iso_time("time_iso").alias("ts"),
        *amounts,
        _taker_side(TARGET),
    )
    return union_venues(anchor, target)


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate archived trades and drop invalid timestamps. Trades are immutable, so duplicates are identical."""
    return trades.filter(F.isnotnull("ts")).distinct()


def read_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the trade archives, including duplicates."""
    return parse_archived_trades(
        *(read_table(spark, data_dir, f"{venue.name}_trades") for venue in VENUES)
    )


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated trades with valid timestamps from the archives."""
    # Deduplicating by id before parsing shuffles narrower rows, and only the columns that a query uses.
    archives = (read_table(spark, data_dir, f"{venue.name}_trades") for venue in VENUES)
    trades = parse_archived_trades(
        *(records.dropDuplicates(["key_name", "trade_id"]) for records in archives)
    )
    return trades.filter(F.isnotnull("ts"))


def parse_native_trades(pages: DataFrame, venue: Venue) -> DataFrame:
    """Parse a venue's pages into its native trade schema, keeping trades with an id and a valid timestamp.

    The anchor's fields are price, qty, quote_qty, time_ms, is_buyer_maker and is_best_match. The target's
    are time_iso, price, size and side.
    """
    records = explode_page_records(pages, "trade", venue)
    if venue == ANCHOR:
        ts = from_epoch_ms("time_ms")
        fields = [
            parse_whole_number("record.id").alias("trade_id"),
            parse_number("record.price").alias("price"),
            parse_number("record.qty").alias("qty"),
            parse_number("record.quoteQty").alias("quote_qty"),
            parse_whole_number("record.time").alias("time_ms"),
            _variant_to_boolean("record.isBuyerMaker").alias("is_buyer_maker"),
            _variant_to_boolean("record.isBestMatch").alias("is_best_match"),
        ]
    else:
        ts = parse_iso_time("time_iso")
        fields = [
            F.col("record.timestamp").alias("time_iso"),
            parse_whole_number("record.trade_id").alias("trade_id"),
            parse_number("record.price").alias("price"),
            parse_number("record.size").alias("size"),
            F.nullif("record.side", F.lit("")).alias("side"),
        ]
    parsed = records.select(key_name("symbol", venue), *fields, *PAGE_PRECEDENCE)
    return parsed.withColumn(
        "ts", evaluate_once(F.when(F.isnotnull("trade_id"), ts))
    ).filter(F.isnotnull("ts"))


def extract_declared_trades(
    records: DataFrame, venue: Venue, types: Mapping[str, str]
) -> DataFrame:
    """Extract caller-declared fields from a venue's flattened `records`, keeping the latest record per trade.

    `types` maps field names (dot-separated if nested) to 'string', 'double', 'bigint' or 'boolean'. The output has
    key_name, the venue's id and timestamp, the declared fields, and `misfits`: the number of values set to null
    because they could not be parsed as their declared type.
    """
    if unsupported_types := set(types.values()) - _FIELD_PARSERS.keys():
        raise ValueError(f"fields can't be declared as {sorted(unsupported_types)}")
    types = IDENTITY_FIELDS[venue] | dict(types) | IDENTITY_FIELDS[venue]
    raw_values = [F.col("fields")[name] for name in types]
    values = [
        _FIELD_PARSERS[dtype](raw)
        for dtype, raw in zip(types.values(), raw_values, strict=True)
    ]
    conversions = (
        pair
        for dtype, *pair in zip(types.values(), raw_values, values, strict=True)
        if dtype != "string"
    )
    error_count = sum(
        (raw.isNotNull() & value.isNull()).cast("int") for raw, value in conversions
    )
    # Use positional aliases until the final step, because declared field names can be arbitrary strings.
    aliased = [value.alias(f"field_{index}") for index, value in enumerate(values)]
    parsed = records.filter(is_venue(venue)).select(
        key_name("symbol", venue),
        F.inline(F.array(F.struct(*aliased, error_count.alias("misfits")))),
        *PAGE_PRECEDENCE,
    )
    valid = parsed.filter(
        F.isnotnull("field_0") & parse_trade_time("field_1", venue).isNotNull()
    )
    latest = get_latest_records(valid, ["key_name", "field_0"], PAGE_PRECEDENCE).drop(
        *PAGE_PRECEDENCE
    )
    return latest.toDF("key_name", *types, "misfits")


def parse_trade_time(field: str, venue: Venue) -> Column:
    """Parse a timestamp in the venue's native format, returning null if it is invalid."""
    return from_epoch_ms(field) if venue == ANCHOR else parse_iso_time(field)


def parse_trade_pages(pages: DataFrame) -> DataFrame:
    """Parse both venues' pages into normalized trades, keeping the ordering columns needed for deduplication."""
    anchor = parse_native_trades(pages, ANCHOR)
    target = parse_native_trades(pages, TARGET).withColumnRenamed("size", "qty")
    common_columns = ["key_name", "trade_id", "ts", "price", "qty"]
    return union_venues(
        anchor.select(*common_columns, _taker_side(ANCHOR), *PAGE_PRECEDENCE),
        target.select(*common_columns, _taker_side(TARGET), *PAGE_PRECEDENCE),
    )


def get_latest_page_trades(pages: DataFrame) -> DataFrame:
    """Return the latest normalized record for each trade in both venues' pages."""
    return get_latest_records(
        parse_trade_pages(pages), TRADE_KEY, PAGE_PRECEDENCE
    ).drop(*PAGE_PRECEDENCE)


def _taker_side(venue: Venue) -> Column:
    if venue == ANCHOR:
        is_buyer_maker = F.col("is_buyer_maker")
        return F.when(is_buyer_maker, "sell").when(~is_buyer_maker, "buy").alias("side")
    side = F.lower("side")
    return F.when(side.isin("buy", "sell"), side).alias("side")


def _variant_to_boolean(variant: str) -> Column:
    return F.when(
        F.schema_of_variant(variant) == "BOOLEAN", F.col(variant).cast("boolean")
    )
