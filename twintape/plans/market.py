"""Market-wide analytics: turnover, risk, asset valuation and pair correlation."""

from pyspark.sql import DataFrame, SparkSession

from twintape.operators import assets, correlation, market
from twintape.operators.correlation import LSHConfig, SearchConfig
from twintape.operators.pairs import unambiguous_pairs
from twintape.plans.anomalies import repair_anomalies
from twintape.plans.candles import align_venues
from twintape.plans.inputs import read_anchor_daily_candles, read_current_symbols
from twintape.settings import DEFAULT_RULES, Rules

DEFAULT_SEARCH = SearchConfig()
DEFAULT_HASHING = LSHConfig()


def consolidated_candles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Consolidate both venues' candles into a single price series per pair.

    Returns one row per repaired pair and day. `venues_used` counts the venues whose candle was complete and had
    volume; prices are null when it is zero.
    """
    return market.consolidate_candles(repair_anomalies(spark, data_dir, rules=rules))


def venue_volume_share(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each venue's turnover (close times volume) and the target's share of the total.

    Returns one row per quote asset and month, plus a rollup row with month 'all'. Turnover is denominated in the
    quote asset, so it cannot be summed across assets.
    """
    return market.compute_turnover_by_quote(
        align_venues(spark, data_dir, rules=rules),
        _load_shared_markets(spark, data_dir),
    )


def most_divergent_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank each month's most divergent pairs, whose venues differ persistently rather than in isolated spikes.

    Returns one row per month and `place`, ranked by the mean deviation between the repaired closes.
    """
    return market.rank_divergent_pairs(
        repair_anomalies(spark, data_dir, rules=rules), places
    )


def returns_and_volatility(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute standard risk metrics for each venue from the repaired closes.

    Returns one row per venue, pair and day, with the log return since the previous calendar day, its 30-day
    rolling standard deviation, and the `drawdown` from the running maximum close.
    """
    return market.compute_risk_metrics(repair_anomalies(spark, data_dir, rules=rules))


def venue_return_regression(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how well the repaired target tracks the anchor by regressing its daily returns on the anchor's.

    Returns one row per repaired pair. With perfect tracking, `slope` and `r_squared` are 1 and `intercept` is 0.
    """
    return market.regress_returns(repair_anomalies(spark, data_dir, rules=rules))


def cross_rate_check(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check cross-rate consistency within each venue: the close of X/A should approximate X/B times B/A.

    Returns one row per venue, pair, `via_asset` and day, with both prices and their deviation, before any repair.
    """
    return assets.compare_cross_rates(
        _load_shared_markets(spark, data_dir),
        align_venues(spark, data_dir, rules=rules),
    )


def asset_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest conversion path from each asset to its venue's `hub`, the most common quote asset.

    Returns one row per venue and asset, with the number of `hops` and the `next_asset` to trade into. Pairs can
    be traded in either direction. Both columns are null if no path exists.
    """
    return assets.find_conversion_routes(read_current_symbols(spark, data_dir))


def asset_daily_values(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Price all assets in a common `unit`, including those not directly quoted in it.

    Returns one row per asset and day on which the anchor's closes give a conversion path to the most common quote
    asset. `value` is the product of the rates along the shortest path, whose first hop is `via_asset`.
    """
    return assets.compute_daily_asset_values(
        _load_shared_markets(spark, data_dir),
        read_anchor_daily_candles(spark, data_dir, rules),
    )


def comoving_pair_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_correlation: float = 0.8,
    search: SearchConfig = DEFAULT_SEARCH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group highly correlated pairs so that a panel can avoid duplicate exposure to the same market.

    Groups are the connected components of a graph linking pairs with strongly correlated daily returns. Returns
    one row per pair, with its group's minimum pair name and size. The search is exact because a single missed
    edge can split a group.
    """
    return correlation.find_correlated_groups(
        read_anchor_daily_candles(spark, data_dir, rules), min_correlation, search
    )


def approx_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    search: SearchConfig = DEFAULT_SEARCH,
    hashing: LSHConfig = DEFAULT_HASHING,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find each pair's `count` approximate nearest neighbours by correlation of daily returns.

    Returns one row per pair and neighbour. Only pairs that share an LSH bucket are compared, so a few true
    neighbours may be missed, but the reported correlations are always exact.
    """
    return correlation.find_nearest_neighbours(
        read_anchor_daily_candles(spark, data_dir, rules), count, search, hashing
    )


def _load_shared_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.get_shared_markets(
        unambiguous_pairs(read_current_symbols(spark, data_dir))
    )
