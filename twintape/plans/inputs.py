"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from twintape.functions.symbols import by_venue, key_name
from twintape.operators.resample import to_date_keyed, aggregate_session_candles
from twintape.settings import ANCHOR, VENUES, Rules
from twintape.sources.bars import get_latest_page_bars, read_bars
from twintape.sources.catalogues import current_symbols
from twintape.sources.pages import read_pages, with_records
from twintape.storage.scratch import materialize


def read_current_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each venue's symbols from its latest catalogue snapshot."""
    return current_symbols(
        materialize(with_records(read_pages(spark, data_dir, "catalogue"), "catalogue"))
    )


def read_daily_candles(
    spark: SparkSession, data_dir: str, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Read the anchor's session candles (without gap filling) and the target's daily bars from the archives."""
    anchor, target = (read_bars(spark, data_dir, venue, rules) for venue in VENUES)
    return aggregate_session_candles(anchor, rules), target


def parse_daily_candles(pages: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Parse candle pages into anchor and target candles, in the same format as `read_daily_candles`."""
    anchor, target = (
        get_latest_page_bars(pages, venue, rules).drop("page_id") for venue in VENUES
    )
    return aggregate_session_candles(anchor, rules), target


def filter_pages_by_pairs(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the pages whose symbol maps to a `key_name` in `pairs`."""
    keyed_pages = pages.withColumn(
        "key_name", by_venue(lambda venue: key_name("symbol", venue))
    )
    return keyed_pages.join(pairs, "key_name", "left_semi").drop("key_name")


def read_anchor_daily_candles(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    """Read the anchor's archived session candles, keyed by `day`, without gap filling."""
    return to_date_keyed(
        aggregate_session_candles(read_bars(spark, data_dir, ANCHOR, rules), rules)
    )
