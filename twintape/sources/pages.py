"""Parse and validate raw responses. A *page* is one response, with its JSON text in `body`."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from twintape.functions.columns import ColumnOrName, evaluate_once
from twintape.functions.symbols import is_known_venue, is_venue
from twintape.settings import ANCHOR, TARGET, VENUES, Venue
from twintape.sources.tables import read_table
from twintape.storage.files import FileSystem

PAGE_KINDS = ("catalogue", "candle", "trade")

# Deduplication order: prefer the record from the latest request, then the most recently ingested one.
PAGE_PRECEDENCE = ("page_no", "page_id", "record_no")

# Response schemas per venue. Numbers are read as strings because they may be quoted or unquoted.
# Variants preserve a field's JSON type where it matters: the string "true" is not a boolean.
BODY_SCHEMAS = {
    ("catalogue", ANCHOR): "map<string, struct<id: string>>",
    ("catalogue", TARGET): "array<struct<instrument_id: variant>>",
    ("candle", ANCHOR): "array<array<string>>",
    ("candle", TARGET): "array<array<string>>",
    (
        "trade",
        ANCHOR,
    ): """array<struct<id: string, price: string, qty: string, quoteQty: string,
        time: string, isBuyerMaker: variant, isBestMatch: variant>>""",
    (
        "trade",
        TARGET,
    ): """array<struct<timestamp: string, trade_id: string, price: string,
        size: string, side: string>>""",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Keys placed before and after the body in its JSON envelope. They are random, so a body cannot spoof an envelope.
_ENVELOPE_SENTINELS = [uuid.uuid4().hex, uuid.uuid4().hex]


def read_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read raw pages from the `<kind>_pages` folder of response files, falling back to the table of that name."""
    pages_dir = f"{data_dir}/{kind}_pages"
    if FileSystem(spark, pages_dir).exists(pages_dir):
        return read_response_files(spark, pages_dir, kind)
    return repartition_for_parsing(read_table(spark, data_dir, f"{kind}_pages"))


def read_response_files(spark: SparkSession, pages_dir: str, kind: str) -> DataFrame:
    """Read one page per file from partition directories such as venue=target/symbol=AB-CD/page_no=0.

    Catalogues use partitions such as venue=target/snapshot_day=2023-01-31. The page_id is the file's
    modification time followed by a short hash of its path, so a later retry still takes precedence.
    """
    request_schema = (
        "snapshot_day date" if kind == "catalogue" else "symbol string, page_no int"
    )
    pages = spark.read.schema(f"body string, venue string, {request_schema}").text(
        pages_dir, wholetext=True
    )
    page_id_expr = "unix_millis(_metadata.file_modification_time) * 1000000 + crc32(_metadata.file_path) % 1000000"
    return pages.withColumn("page_id", F.expr(page_id_expr))


def repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. JSON compresses so well that a small file can take minutes to parse."""
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(parallelism, "page_id")
        if pages.rdd.getNumPartitions() < parallelism
        else pages
    )


def parse_bodies(
    pages: DataFrame, schema: str, body: ColumnOrName = "body"
) -> DataFrame:
    """Parse the body into `records` using an array or map `schema`. The result is null on a schema mismatch."""
    records = _parse_records(body, schema)
    if "variant" in schema:
        records = F.coalesce(records, _parse_records_by_field(body, schema))
    return pages.withColumn("records", evaluate_once(records))


def with_records(pages: DataFrame, kind: str) -> DataFrame:
    """Parse each page with its venue's schema, keeping `body` only if parsing fails.

    The other functions in this module also accept these parsed pages and do not reparse valid bodies.
    """
    for venue in VENUES:
        parsed = parse_bodies(
            pages, BODY_SCHEMAS[kind, venue], F.when(is_venue(venue), F.col("body"))
        )
        pages = parsed.withColumnRenamed("records", _records_column(venue))
    is_malformed = F.isnull(_records_column(ANCHOR)) & F.isnull(_records_column(TARGET))
    return pages.withColumn("body", F.when(is_malformed, F.col("body")))


def parse_pages(pages: DataFrame, kind: str, venue: Venue) -> DataFrame:
    """Return one venue's pages with a parsed `records` column, which is null for malformed pages."""
    venue_pages = pages.filter(is_venue(venue))
    if _records_column(venue) in pages.columns:
        return venue_pages.withColumnRenamed(_records_column(venue), "records")
    return parse_bodies(venue_pages, BODY_SCHEMAS[kind, venue])


def explode_page_records(pages: DataFrame, kind: str, venue: Venue) -> DataFrame:
    """Explode a venue's valid pages into one row per `record`, with its position in `record_no`."""
    exploded = parse_pages(pages, kind, venue).select(
        "*", F.posexplode("records").alias("record_no", "record")
    )
    return exploded.drop("body", "records")


def check_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Validate pages, adding `kind`, `status` and a `records` count. Only malformed pages keep their `body`.

    Valid pages have status 'ok' or 'empty'. The rest have a null record count and status 'unknown_venue',
    'no_body', 'not_json' or 'wrong_shape'. JSON exceeding Spark's nesting limit of 1000 is reported as 'not_json'.
    """
    record_columns = {venue: _records_column(venue) for venue in VENUES}
    if record_columns[ANCHOR] not in pages.columns:
        pages = with_records(pages, kind)
    entries = (
        (
            F.array_distinct(F.map_keys(name))
            if BODY_SCHEMAS[kind, venue].startswith("map")
            else name
        )
        for venue, name in record_columns.items()
    )
    status = (
        F.when(~is_known_venue(), "unknown_venue")
        .when(F.col("records") > 0, "ok")
        .when(F.col("records") == 0, "empty")
        .when(F.col("body").isNull() | (F.col("body") == ""), "no_body")
        .when(F.isnotnull(_parse_single_json_value("body", "string")), "wrong_shape")
        .otherwise("not_json")
    )
    with_counts = pages.withColumn(
        "records", F.coalesce(*map(F.array_size, entries)).cast("bigint")
    )
    return with_counts.drop(*record_columns.values()).withColumns(
        {"status": status, "kind": F.lit(kind)}
    )


def _records_column(venue: Venue) -> str:
    return f"{venue.name}_records"


def _parse_records(body: ColumnOrName, schema: str) -> Column:
    def has_no_nulls(records: Column) -> Column:
        return ~F.exists(
            F.map_values(records) if schema.startswith("map") else records, F.isnull
        )

    return F.get(F.filter(_parse_single_json_value(body, schema), has_no_nulls), 0)


def _parse_records_by_field(body: ColumnOrName, schema: str) -> Column:
    """Parse per field (slower), so a variant that rejects valid JSON, such as duplicate keys, nulls only that field."""

    def parse_record(record: Column) -> Column:
        fields = DataType.fromDDL(schema).elementType
        by_field = {
            field.name: F.from_json(
                record, f"{field.name} {field.dataType.simpleString()}"
            )
            for field in fields
        }
        return F.struct(
            *(parsed[name].alias(name) for name, parsed in by_field.items())
        )

    is_valid = F.isnotnull(_parse_records(body, schema.replace("variant", "string")))
    return F.when(
        is_valid, F.transform(F.from_json(body, "array<string>"), parse_record)
    )


def _parse_single_json_value(body: ColumnOrName, schema: str) -> Column:
    """Parse the body into a one-element array; null unless it is exactly one JSON value matching the schema.

    The body is parsed inside an envelope, because `from_json` ignores any text after the first value.
    """
    start_key, end_key = _ENVELOPE_SENTINELS

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["unreadable"].isNull() & (
            F.map_keys(parsed["envelope"]) == F.lit(_ENVELOPE_SENTINELS)
        )
        return F.when(
            is_valid & (F.array_size(parsed["envelope"][start_key]) == 1),
            parsed["envelope"][start_key],
        )

    wrapped_body = F.concat(
        F.lit(f'{{"envelope":{{"{start_key}":['), body, F.lit(f'],"{end_key}":[]}}}}')
    )
    parsed = F.from_json(
        wrapped_body,
        f"envelope map<string, array<{schema}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), unwrap_envelope)[0]
