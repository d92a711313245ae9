"""Operators for normalized trades. One pair may hold a third of the rows, so none moves a pair to a single partition."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.columns import null_as_false
from twintape.functions.numbers import (
    positive_or_null,
    relative_deviation,
    round_amount,
)
from twintape.functions.symbols import by_venue, is_venue
from twintape.functions.times import floor_time, minutes
from twintape.operators.asof import asof_join
from twintape.operators.intervals import merge_intervals
from twintape.operators.ranking import add_row_numbers, get_top_n_per_key
from twintape.settings import ANCHOR, TRADE_KEY, VENUES
from twintape.storage.scratch import materialize

BAR_MINUTES = ANCHOR.bar_hours * 60

# Gap detection groups trade ids into blocks of 2**18 and then 2**41. This splits the 64-bit id space into three
# levels, so no window partition has more than 2**23 rows, however dense or sparse the ids are.
_ID_BLOCK_BITS = (18, 41)
_BASIS_POINTS = 10_000
_FEED_KEY = ("venue", "key_name")


def add_tape_numbers(trades: DataFrame) -> DataFrame:
    """Add `tape_no`, a row number per pair ordered by timestamp, venue (anchor first) and trade id."""
    return add_row_numbers(trades, ["key_name"], ["ts", "venue", "trade_id"], "tape_no")


def latest_first_order() -> list[Column]:
    """Return the sort columns for latest-first order, breaking ties by descending trade id."""
    return [F.desc("ts"), F.desc("trade_id")]


def get_latest_trades(trades: DataFrame) -> DataFrame:
    """Return the latest `venue.recent_trades` trades per venue and pair, with a 1-based `recency` rank."""
    ranked = get_top_n_per_key(
        trades,
        _FEED_KEY,
        latest_first_order(),
        max(venue.recent_trades for venue in VENUES),
        "recency",
    )
    latest = ranked.filter(
        F.col("recency") <= by_venue(lambda venue: venue.recent_trades)
    )
    return latest.select(*TRADE_KEY, "recency", "ts", "price", "qty", "side")


def round_amounts(trades: DataFrame) -> DataFrame:
    """Round all double columns to eight decimal places."""
    return trades.withColumns(
        {name: round_amount(name) for name, dtype in trades.dtypes if dtype == "double"}
    )


def filter_executed_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a positive price and quantity, and add the `bar_start` of their four-hour bar."""
    return trades.filter("price > 0 AND qty > 0").withColumn(
        "bar_start", floor_time("ts", BAR_MINUTES)
    )


def candles_of(trades: DataFrame) -> DataFrame:
    """Aggregate executed trades into one candle per venue, pair and `bar_start`."""
    qty, side = F.col("qty"), F.col("side")
    return trades.groupBy(*_FEED_KEY, "bar_start").agg(
        F.min_by("price", _trade_order_key()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", _trade_order_key()).alias("close"),
        F.sum(qty).alias("volume"),
        (F.sum(F.col("price") * qty) / F.sum(qty)).alias("vwap"),
        F.sum(F.when(side == "buy", qty).otherwise(0.0)).alias("buy_volume"),
        F.sum(F.when(side == "sell", qty).otherwise(0.0)).alias("sell_volume"),
        F.count("*").alias("trades"),
    )


def check_against_bars(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Count one venue's executed trades per published bar, and check them against its price range and volume.

    A bar may be misaligned with the time buckets, and ends early if the next one begins. It overlaps at
    most two buckets, so the range join becomes an equi-join on pair and bucket.
    """
    bar_duration = minutes(BAR_MINUTES)
    next_start = F.lead("ts").over(
        Window.partitionBy("key_name", "bar_start").orderBy("ts")
    )
    bucketed_bars = materialize(
        bars.withColumn("slot", floor_time("ts", BAR_MINUTES))
        .withColumn(
            "bar_start", F.explode(F.array("slot", F.col("slot") + bar_duration))
        )
        .filter(F.col("bar_start") < F.col("ts") + bar_duration)
        .withColumn("end", F.least(F.col("ts") + bar_duration, next_start))
        .select(
            "key_name",
            "bar_start",
            F.col("ts").alias("start"),
            "end",
            "high",
            "low",
            "volume",
        )
    )
    return (
        trades.join(bucketed_bars, ["key_name", "bar_start"])
        .filter((F.col("start") <= F.col("ts")) & (F.col("ts") < F.col("end")))
        .groupBy("key_name", "start")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("price") > F.col("high")).alias("above_high"),
            F.count_if(F.col("price") < F.col("low")).alias("below_low"),
            F.sum("qty").alias("traded_qty"),
            (F.sum("qty") / positive_or_null(F.max("volume"))).alias("volume_coverage"),
        )
        .withColumnRenamed("start", "bar_start")
    )


def find_off_market_trades(
    trades: DataFrame, max_deviation: float, min_trades: int
) -> DataFrame:
    """Return executed trades that deviate from the median price of their venue's bar by more than `max_deviation`.

    The median is computed over prices rounded to a basis point, so tasks shuffle one count per price level
    regardless of trade count. Bars with fewer than `min_trades` have no reliable median and are skipped.
    """
    off_market = _with_market_price(trades, min_trades, "inner").filter(
        F.col("dev") > max_deviation
    )
    return off_market.select(*TRADE_KEY, "ts", "price", "qty", "market_price", "dev")


def filter_on_market_trades(
    trades: DataFrame, max_deviation: float, min_trades: int
) -> DataFrame:
    """Return the executed trades not flagged by `find_off_market_trades`."""
    with_deviation = _with_market_price(trades, min_trades, "left")
    return with_deviation.filter(~null_as_false(F.col("dev") > max_deviation)).select(
        *trades.columns
    )


def find_trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of missing trade ids per venue and pair, with the timestamps before and after each gap.

    Gaps within an id block are found from its trades; gaps between blocks need only each block's first and last trade.
    """

    def get_adjacent_trades(id_ranges: DataFrame, *partition_cols: Column) -> DataFrame:
        next_trade = F.lead("first").over(
            Window.partitionBy(*partition_cols, *_FEED_KEY).orderBy("first.trade_id")
        )
        return id_ranges.select(
            *_FEED_KEY, F.col("last").alias("below"), next_trade.alias("above")
        )

    trade = F.struct("trade_id", "ts")
    id_ranges = (
        trades.select(*TRADE_KEY, "ts")
        .distinct()
        .withColumns({"first": trade, "last": trade})
    )
    adjacent_dfs = []
    for bits in _ID_BLOCK_BITS:
        block_id = F.shiftright("first.trade_id", bits)
        adjacent_dfs.append(get_adjacent_trades(id_ranges, block_id))
        id_ranges = id_ranges.groupBy(block_id, *_FEED_KEY).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return (
        reduce(DataFrame.union, adjacent_dfs, get_adjacent_trades(id_ranges))
        .filter("above.trade_id - 1 > below.trade_id")
        .selectExpr(
            *_FEED_KEY,
            "below.trade_id + 1 AS first_missing_id",
            "above.trade_id - 1 AS last_missing_id",
            "above.trade_id - 1 - below.trade_id AS missing",
            "below.ts AS ts_before",
            "above.ts AS ts_after",
        )
    )


def compare_with_anchor(
    target: DataFrame, anchor: DataFrame, max_age_ms: int
) -> DataFrame:
    """As-of join target to anchor trades with positive prices, and add the deviation. `anchor` may have duplicates."""
    quotes = anchor.filter("price > 0").selectExpr(
        "key_name", "ts", "trade_id AS anchor_trade_id", "price AS anchor_price"
    )
    trades = target.filter("price > 0").select("key_name", "trade_id", "ts", "price")
    matched = asof_join(trades, quotes, ["key_name"], max_age_ms).select(
        *trades.columns, "match.*", "age_ms"
    )
    return matched.withColumn("dev", relative_deviation("price", "anchor_price"))


def minute_deviations(trades: DataFrame) -> DataFrame:
    """Compute the deviation between the venues' last prices for each pair and `minute_start` in which both traded."""
    last_prices = [
        F.max_by("price", F.when(is_venue(venue), _trade_order_key())).alias(
            f"price_{venue.name}"
        )
        for venue in VENUES
    ]
    counts = [
        F.count_if(is_venue(venue)).alias(f"trades_{venue.name}") for venue in VENUES
    ]
    return (
        trades.groupBy("key_name", "minute_start")
        .agg(*last_prices, *counts)
        .filter("trades_anchor > 0 AND trades_target > 0")
        .withColumn("dev", relative_deviation("price_anchor", "price_target"))
    )


def slot_activity(trades: DataFrame) -> DataFrame:
    """Aggregate the first and last timestamp, trade count and volume per venue, pair and `slot_start`."""
    return trades.groupBy(*_FEED_KEY, "slot_start").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("trades"),
        F.zeroifnull(F.sum("qty")).alias("volume"),
    )


def sessionize_activity(activity: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Merge time slots into sessions with no inactivity gap longer than `max_gap_minutes`.

    Slots must not exceed `max_gap_minutes`, because gaps within a slot are not detected.
    """
    totals = [F.sum("trades").alias("trades"), F.sum("volume").alias("volume")]
    return merge_intervals(
        activity, _FEED_KEY, "first_ts", "last_ts", minutes(max_gap_minutes), *totals
    )


def _with_market_price(trades: DataFrame, min_trades: int, how: str) -> DataFrame:
    bar_key = [*_FEED_KEY, "bar_start"]
    price_level = F.rint(F.ln("price") * _BASIS_POINTS)
    bar_stats = trades.groupBy(*bar_key).agg(
        F.count("*").alias("size"), F.median(price_level).alias("level")
    )
    market_price = F.exp(F.col("level") / _BASIS_POINTS).alias("market_price")
    market_prices = materialize(
        bar_stats.filter(F.col("size") >= min_trades).select(*bar_key, market_price)
    )
    return trades.join(market_prices, bar_key, how).withColumn(
        "dev", relative_deviation("price", "market_price")
    )


def _trade_order_key() -> Column:
    return F.struct("ts", "trade_id")
