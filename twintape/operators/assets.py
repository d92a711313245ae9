"""Operations on the graph of assets linked by trading pairs. A *market* is a pair split into `base` and `quote`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintape.functions.numbers import relative_deviation
from twintape.functions.symbols import by_venue
from twintape.operators.graphs import find_shortest_paths
from twintape.operators.reshape import unpivot_by_venue
from twintape.settings import ANCHOR
from twintape.storage.scratch import materialize


def get_shared_markets(pairs: DataFrame) -> DataFrame:
    """Return the key_name, base and quote of pairs whose anchor_name splits into exactly two parts."""
    return _split_symbol(pairs, "anchor_name", F.lit(ANCHOR.separator)).select(
        "key_name", "base", "quote"
    )


def find_conversion_routes(symbols: DataFrame) -> DataFrame:
    """Return the hop count and next asset on the shortest path from each asset to its venue's main quote asset."""
    markets = _split_symbol(symbols, "symbol", by_venue(lambda venue: venue.separator))
    markets = materialize(
        markets.filter("base <> '' AND quote <> ''").select("venue", "base", "quote")
    )
    bidirectional_edges_sql = "inline(array(struct(base AS node, quote AS via), struct(quote AS node, base AS via)))"
    edges = markets.selectExpr("venue", bidirectional_edges_sql, "1D AS rate")
    venue_hubs = _get_main_quote_asset(markets, ["venue"])
    routes = find_shortest_paths(
        edges, venue_hubs.withColumnRenamed("hub", "node"), ["venue"]
    )
    return (
        edges.select("venue", "node")
        .distinct()
        .join(F.broadcast(venue_hubs), "venue")
        .join(routes, ["venue", "node"], "left")
        .selectExpr("venue", "node AS asset", "hub", "hops", "via AS next_asset")
    )


def compute_daily_asset_values(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """Value each asset in the main quote asset, using each day's closes along the shortest conversion path."""
    markets = materialize(markets)
    main_quote = F.lit(_get_main_quote_asset(markets, []).first()["hub"]).cast("string")
    closes = candles.filter("close > 0").join(markets, "key_name")
    edges = materialize(
        closes.selectExpr("day", "base AS node", "quote AS via", "close AS rate")
    )
    roots = (
        edges.filter(F.col("via") == main_quote)
        .selectExpr("day", "via AS node")
        .distinct()
    )
    routes = (
        find_shortest_paths(edges, roots, ["day"])
        .filter("hops > 0")
        .withColumn("unit", main_quote)
    )
    return routes.selectExpr(
        "node AS asset", "day", "unit", "value", "hops", "via AS via_asset"
    )


def compare_cross_rates(markets: DataFrame, aligned: DataFrame) -> DataFrame:
    """Compare the X/A close with the implied cross rate X/B times B/A, for each venue, triangle and day."""
    triangles = materialize(find_market_triangles(materialize(markets)))
    triangle_pairs = triangles.select(
        F.explode(F.array("key_name", "first_leg", "second_leg")).alias("key_name")
    )
    triangle_candles = aligned.join(triangle_pairs.distinct(), "key_name", "left_semi")
    closes = materialize(
        unpivot_by_venue(
            triangle_candles, ["key_name", "day"], close="close_{}"
        ).filter("close > 0")
    )

    def get_leg_closes(leg: str) -> DataFrame:
        return closes.withColumnsRenamed({"key_name": leg, "close": f"{leg}_close"})

    return (
        triangles.join(closes, "key_name")
        .join(get_leg_closes("first_leg"), ["first_leg", "venue", "day"])
        .join(get_leg_closes("second_leg"), ["second_leg", "venue", "day"])
        .withColumn(
            "implied_close", F.col("first_leg_close") * F.col("second_leg_close")
        )
        .selectExpr(
            "venue",
            "key_name",
            "via_asset",
            "day",
            "close AS direct_close",
            "implied_close",
        )
        .withColumn("dev", relative_deviation("direct_close", "implied_close"))
    )


def find_market_triangles(markets: DataFrame) -> DataFrame:
    """Find each market X/A and `via_asset` B for which `first_leg` X/B and `second_leg` B/A exist.

    A must be a quote of both X and B. Candidates come from whichever has the lower out-degree (fewer quotes),
    which avoids a self-join on high-degree assets.
    """
    edges = markets.filter("base <> quote").select("base", "quote")
    out_degrees = materialize(edges.groupBy("base").count())
    x_has_lower_degree = F.col("x_quotes") <= F.col("b_quotes")
    endpoints = {
        "narrow": F.when(x_has_lower_degree, F.col("x")).otherwise(F.col("b")),
        "wide": F.when(x_has_lower_degree, F.col("b")).otherwise(F.col("x")),
    }
    return (
        edges.toDF("x", "b")
        .join(out_degrees.toDF("x", "x_quotes"), "x")
        .join(out_degrees.toDF("b", "b_quotes"), "b")
        .withColumns(endpoints)
        .join(edges.toDF("narrow", "a"), "narrow")
        .join(edges.toDF("wide", "a"), ["wide", "a"], "left_semi")
        .selectExpr(
            "x || a AS key_name",
            "b AS via_asset",
            "x || b AS first_leg",
            "b || a AS second_leg",
        )
    )


def _split_symbol(df: DataFrame, symbol_col: str, separator: Column) -> DataFrame:
    """Split `symbol_col` into `base` and `quote`, keeping only rows with exactly one separator."""
    parts = F.split(symbol_col, separator)
    return df.filter(F.array_size(parts) == 2).withColumns(
        {"base": F.get(parts, 0), "quote": F.get(parts, 1)}
    )


def _get_main_quote_asset(markets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the most common quote asset per group as `hub`. Ties resolve to the first in sort order."""
    counts = markets.groupBy(*group_cols, "quote").count()
    return counts.groupBy(*group_cols).agg(
        F.min_by("quote", F.struct(-F.col("count"), "quote")).alias("hub")
    )
