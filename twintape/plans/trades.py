"""Queries over the trade archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.functions.symbols import is_venue
from twintape.functions.times import hours
from twintape.operators import lead_lag, sketches, trades
from twintape.settings import ANCHOR, DEFAULT_RULES, TARGET, Rules
from twintape.sources.bars import archived_bars, read_bar_records
from twintape.sources.trades import read_trade_records, read_trades


def trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave both venues' trades into a chronological tape for replaying each pair.

    Returns one row per venue, pair and trade id. `tape_no` is a per-pair sequence number ordered by time, with
    anchor trades first on ties.
    """
    return trades.add_tape_numbers(read_trades(spark, data_dir))


def latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each venue's current recent-trades snapshot from the archives.

    Returns each pair's latest 1000 trades on the anchor and latest 100 on the target, with amounts rounded to
    eight decimal places. The most recent trade has `recency` 1.
    """
    return trades.round_amounts(trades.get_latest_trades(read_trades(spark, data_dir)))


def trades_to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into four-hour candles, independently of the candles the venues publish.

    Returns one row per venue, pair and bar with at least one trade, with the OHLCV values, the volume-weighted
    average price `vwap`, the volume per side and the trade count.
    """
    return trades.candles_of(
        trades.filter_executed_trades(read_trades(spark, data_dir))
    )


def trades_against_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the anchor's bars against its trades, since the repair treats those bars as the source of truth.

    Returns one row per bar with at least one trade, reporting the trades priced above its high or below its low,
    and the share of its volume covered by trades.
    """
    anchor_trades_df = trades.filter_executed_trades(
        read_trades(spark, data_dir).filter(is_venue(ANCHOR))
    )
    # Bars go back much further than trades. Drop those that ended before the first trade to avoid shuffling them.
    first_trade_ts = (
        read_trade_records(spark, data_dir)
        .filter(is_venue(ANCHOR))
        .select(F.min("ts"))
        .scalar()
    )
    recent_bars_df = read_bar_records(spark, data_dir, ANCHOR).filter(
        F.col("ts") > first_trade_ts - hours(ANCHOR.bar_hours)
    )
    return trades.check_against_bars(
        anchor_trades_df, archived_bars(recent_bars_df, ANCHOR)
    )


def off_market_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    max_deviation: float = 0.1,
    min_trades: int = 5,
) -> DataFrame:
    """Find outlier trades priced far from the median of their four-hour bar, which would distort its high or low."""
    return trades.find_off_market_trades(
        trades.filter_executed_trades(read_trades(spark, data_dir)),
        max_deviation,
        min_trades,
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing trades from gaps in each pair's trade id sequence.

    Returns one row per venue, pair and range of missing ids, with the timestamps of the adjacent trades.
    """
    return trades.find_trade_id_gaps(read_trade_records(spark, data_dir))


def cross_venue_trade_deviation(
    spark: SparkSession, data_dir: str, *, max_age_ms: int = 60_000
) -> DataFrame:
    """Compare each target trade's price with the latest anchor trade as of its timestamp.

    Returns one row per target trade with a positive price. The anchor trade, its `age_ms` and the deviation are
    null if there is no anchor trade within `max_age_ms`.
    """
    target_trades_df = read_trades(spark, data_dir).filter(is_venue(TARGET))
    return trades.compare_with_anchor(
        target_trades_df,
        read_trade_records(spark, data_dir).filter(is_venue(ANCHOR)),
        max_age_ms,
    )


def venue_lead_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: int = 10,
    lags: int = 6,
    min_matches: int = 30,
    max_deviation: float = 0.1,
    min_trades: int = 5,
) -> DataFrame:
    """Test whether the anchor's price leads the target's for each pair.

    Returns one row per pair and `lag_seconds`, with the number `n` of anchor returns matched to a target return
    at that lag, and their `correlation`. The correlation is null if `n` is below `min_matches` or either series
    has zero variance. Off-market trades are excluded.
    """
    on_market_df = trades.filter_on_market_trades(
        trades.filter_executed_trades(read_trades(spark, data_dir)),
        max_deviation,
        min_trades,
    )
    return lead_lag.compute_lagged_correlations(
        on_market_df, interval_seconds, lags, min_matches
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles for each pair.

    Returns one row per venue and pair, with the exact count and maximum, and the approximate 50th, 90th and 99th
    percentiles of the quantity.
    """
    return sketches.estimate_trade_size_quantiles(read_trades(spark, data_dir))


def approx_distinct_trades(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct counts to monitor the trade feeds without the cost of deduplication.

    Returns one row per venue and session day, plus a rollup row with period 'all', with the exact landed row
    count and approximate counts of distinct trades and pairs.
    """
    return sketches.estimate_distinct_counts(read_trade_records(spark, data_dir), rules)


def approx_busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter pairs in each trade feed, for capacity planning.

    Returns one row per venue and pair with about 1% or more of the raw rows, with its estimated row count.
    """
    return sketches.find_frequent_pairs(read_trade_records(spark, data_dir))
