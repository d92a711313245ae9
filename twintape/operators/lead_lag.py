"""Lead-lag analysis between venues. Grouping and joining by pair and interval avoids skew from high-volume pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.functions.numbers import log_ratio, has_multiple_values
from twintape.functions.symbols import is_venue
from twintape.functions.times import epoch_ms
from twintape.settings import ANCHOR, TARGET
from twintape.storage.scratch import materialize


def compute_interval_returns(trades: DataFrame, interval_seconds: int) -> DataFrame:
    """Compute the log return (`move`) of each feed's last price between consecutive intervals that both have trades."""
    feed_key = ["venue", "key_name"]
    interval = F.call_function(
        "div", epoch_ms("ts"), F.lit(1000 * interval_seconds)
    ).alias("interval")
    prices = trades.groupBy(*feed_key, interval).agg(
        F.max_by("price", F.struct("ts", "trade_id")).alias("price")
    )
    exploded = prices.withColumn("age", F.explode(F.lit([0, 1])))
    current_price, previous_price = (
        F.max(F.when(F.col("age") == lag, F.col("price"))) for lag in (0, 1)
    )
    by_interval = exploded.groupBy(
        *feed_key, (F.col("interval") + F.col("age")).alias("interval")
    )
    return by_interval.agg(
        log_ratio(current_price, previous_price).alias("move")
    ).filter(F.isnotnull("move"))


def compute_lagged_correlations(
    trades: DataFrame, interval_seconds: int, max_lag: int, min_samples: int
) -> DataFrame:
    """Compute the correlation between anchor returns at t and target returns at t + lag, for each pair and lag."""
    returns = materialize(compute_interval_returns(trades, interval_seconds))
    anchor = returns.filter(is_venue(ANCHOR)).selectExpr(
        "key_name", "interval", "move AS leading"
    )
    target = returns.filter(is_venue(TARGET)).withColumn(
        "lag", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    )
    target = target.selectExpr(
        "key_name", "interval - lag AS interval", "lag", "move AS following"
    )
    is_valid_sample = (
        (F.count("*") >= min_samples)
        & has_multiple_values("leading")
        & has_multiple_values("following")
    )
    correlation = F.try_divide(
        F.covar_pop("leading", "following"),
        F.stddev_pop("leading") * F.stddev_pop("following"),
    )
    return (
        anchor.join(target, ["key_name", "interval"])
        .groupBy("key_name", (F.col("lag") * interval_seconds).alias("lag_seconds"))
        .agg(
            F.count("*").alias("n"),
            F.when(is_valid_sample, F.round(correlation, 9)).alias("correlation"),
        )
    )
