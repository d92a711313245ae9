"""Input table schemas and readers. Each table is a file or directory named `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

_REQUEST_PAGE_SCHEMA = "page_id bigint, venue string, symbol string, page_no int, fetched_at timestamp_ntz, body string"

SCHEMAS = {
    "catalogue_pages": "page_id bigint, venue string, snapshot_day date, body string",
    "candle_pages": _REQUEST_PAGE_SCHEMA,
    "trade_pages": _REQUEST_PAGE_SCHEMA,
    "anchor_bars": """bar_id bigint, symbol string, page_no int, time_ms bigint,
        open double, high double, low double, close double, volume double""",
    "target_bars": """bar_id bigint, symbol string, page_no int, time_iso string,
        open string, high string, low string, close string, volume string""",
    "anchor_trades": """trade_id bigint, key_name string, price double, qty double, quote_qty double,
        time_ms bigint, is_buyer_maker boolean, is_best_match boolean""",
    "target_trades": """trade_id bigint, key_name string, time_iso string,
        price double, qty double, side string""",
    "backfill_requests": """request_id bigint, venue string, symbol string,
        start_at timestamp_ntz, end_at timestamp_ntz""",
    "bar_reviews": "review_id bigint, symbol string, session_day date, is_bad boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # By default Spark would skip a file whose modification time is over a week behind the newest.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # A plain path must be a directory to be streamed; a glob may also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
