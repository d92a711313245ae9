"""Market metrics computed from aligned or repaired daily candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.candles import is_complete
from twintape.functions.columns import explode_with_total
from twintape.functions.numbers import (
    log_ratio,
    positive_or_null,
    relative_deviation,
    has_multiple_values,
)
from twintape.functions.times import month_label
from twintape.operators.ranking import get_top_n_per_key
from twintape.operators.reshape import unpivot_by_venue
from twintape.settings import PRICE_COLUMNS, OHLCV_COLUMNS, VENUES, Venue

# Round means before ranking so that floating-point summation order can't affect the rank.
_RANKING_DECIMALS = 12


def daily_return(
    close_col: str, partition_cols: Sequence[str] = ("key_name",)
) -> Column:
    """Compute the log return since the previous calendar day; null across a gap or unless both closes are positive."""
    day_window = Window.partitionBy(*partition_cols).orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(day_window)) == 1
    return F.when(
        is_consecutive, log_ratio(close_col, F.lag(close_col).over(day_window))
    )


def consolidate_candles(paired_df: DataFrame) -> DataFrame:
    """Build one candle per pair and day from the venues whose OHLCV values are all positive.

    Open and close are volume-weighted; high and low are the maximum and minimum across venues.
    """

    def valid_candle_or_null(venue: Venue) -> Column:
        suffix = f"_{venue.name}"
        min_price = F.least(*(price + suffix for price in PRICE_COLUMNS))
        is_valid = (
            is_complete(suffix) & (min_price > 0) & (F.col("volume" + suffix) > 0)
        )
        return F.when(
            is_valid,
            F.struct(*(F.col(name + suffix).alias(name) for name in OHLCV_COLUMNS)),
        )

    def volume_weighted_price(field: str) -> Column:
        anchor_price = F.col(f"anchor.{field}")
        target_price = F.col(f"target.{field}")
        weighted_avg = F.try_divide(
            anchor_price * F.col("anchor.volume")
            + target_price * F.col("target.volume"),
            volume,
        )
        return F.coalesce(weighted_avg, anchor_price, target_price).alias(field)

    volume = F.zeroifnull("anchor.volume") + F.zeroifnull("target.volume")
    return paired_df.withColumns(
        {venue.name: valid_candle_or_null(venue) for venue in VENUES}
    ).select(
        "key_name",
        "day",
        volume_weighted_price("open"),
        F.greatest("anchor.high", "target.high").alias("high"),
        F.least("anchor.low", "target.low").alias("low"),
        volume_weighted_price("close"),
        volume.alias("volume"),
        (F.isnotnull("anchor").cast("int") + F.isnotnull("target").cast("int")).alias(
            "venues_used"
        ),
    )


def compute_turnover_by_quote(
    aligned_df: DataFrame, markets_df: DataFrame
) -> DataFrame:
    """Sum each venue's turnover on days both traded, per quote asset and month, with an 'all' months total."""
    both_traded = "close_anchor > 0 AND close_target > 0 AND volume_anchor >= 0 AND volume_target >= 0"
    pair_turnover_df = (
        aligned_df.filter(both_traded)
        .withColumn("month", explode_with_total(month_label("day")))
        .groupBy("key_name", "month")
        .agg(
            *(
                F.expr(f"sum(close_{venue.name} * volume_{venue.name})").alias(
                    venue.name
                )
                for venue in VENUES
            )
        )
    )
    anchor_turnover = F.sum("anchor")
    target_turnover = F.sum("target")
    return (
        pair_turnover_df.join(markets_df, "key_name")
        .groupBy(F.col("quote").alias("quote_asset"), "month")
        .agg(
            F.count("*").alias("pairs"),
            anchor_turnover.alias("turnover_anchor"),
            target_turnover.alias("turnover_target"),
            F.try_divide(target_turnover, anchor_turnover + target_turnover).alias(
                "target_share"
            ),
        )
    )


def rank_divergent_pairs(paired_df: DataFrame, top_n: int) -> DataFrame:
    """Return each month's `top_n` pairs by mean relative deviation between the venues' closes."""
    dev = relative_deviation("close_anchor", "close_target")
    monthly_df = (
        paired_df.filter("close_anchor > 0 AND close_target > 0")
        .groupBy(F.trunc("day", "month").alias("month_start"), "key_name")
        .agg(
            F.count("*").alias("days"),
            F.avg(dev).alias("mean_dev"),
            F.max(dev).alias("max_dev"),
        )
    )
    order_by = [F.round("mean_dev", _RANKING_DECIMALS).desc(), F.asc("key_name")]
    ranked_df = get_top_n_per_key(monthly_df, ["month_start"], order_by, top_n, "place")
    return ranked_df.select(
        "month_start", "key_name", "place", "days", "mean_dev", "max_dev"
    )


def compute_risk_metrics(paired_df: DataFrame) -> DataFrame:
    """Compute log return, rolling 30-calendar-day volatility and drawdown per venue, pair and day."""
    partition_cols = ["key_name", "venue"]
    day_window = Window.partitionBy(*partition_cols).orderBy("day")
    close = positive_or_null("close")
    returns_df = unpivot_by_venue(
        paired_df, ["key_name", "day"], close="close_{}"
    ).withColumns(
        {
            "log_return": daily_return("close", partition_cols),
            "drawdown": 1 - close / F.max(close).over(day_window),
        }
    )
    window_30d = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-29, 0)
    )
    volatility = F.stddev_samp("log_return").over(window_30d).alias("volatility_30d")
    return returns_df.select(
        "venue", "key_name", "day", "log_return", volatility, "drawdown"
    )


def regress_returns(paired_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the target's daily return on the anchor's for each pair."""
    returns_df = paired_df.withColumns(
        {"x": daily_return("close_anchor"), "y": daily_return("close_target")}
    )
    x = F.when(F.isnotnull("y"), F.col("x"))
    y = F.when(F.isnotnull("x"), F.col("y"))
    return returns_df.groupBy("key_name").agg(
        F.count(x).alias("n"),
        F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
        F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_multiple_values(x) & has_multiple_values(y), F.regr_r2(y, x)).alias(
            "r_squared"
        ),
    )
