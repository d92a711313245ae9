"""Compute shortest paths and connected components using iterative joins.

Each step is materialized before the next begins. Neighbours are only aggregated with `min`, so even a hub
with a third of all edges is combined map-side and its edges are never collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.storage.scratch import ScratchTables


def find_shortest_paths(
    edges: DataFrame, roots: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Find each node's shortest path to a root, across multiple graphs at once.

    Chains are first compressed by pointer jumping, so the search only needs one iteration per branch point on a path.

    Args:
        edges: the `graph_keys` columns, which identify the graph, plus `node`, `via` and `rate`. Each edge
            goes from `node` to `via`, and one unit of `node` is worth `rate` units of `via`.
        roots: the `graph_keys` columns and `node`.

    Returns:
        The `graph_keys` columns and `node`; `hops` to the root; `via`, the next hop, with ties broken
        by the smallest node; and `value`, the product of the rates along the path.
    """
    node_key = [*graph_keys, "node"]
    scratch = ScratchTables()
    initial_state = {
        "hops": F.lit(0),
        "via": F.lit(None).cast("string"),
        "age": F.lit(0),
        "value": F.lit(1.0),
    }
    paths = scratch.store(roots.select(*node_key).withColumns(initial_state))
    shortcuts = _compress_chains(edges, paths.select(*node_key), graph_keys, scratch)
    while True:
        frontier = paths.filter("age = 0").selectExpr(
            *graph_keys, "node AS end", "hops AS hops_on", "value"
        )
        candidates = shortcuts.join(frontier, [*graph_keys, "end"])
        candidates = candidates.selectExpr(
            *node_key,
            "hops + hops_on AS hops",
            "via",
            "0 AS age",
            "rate * value AS value",
        )
        # A candidate with the same next hop replaces the older path, whose value may have changed downstream.
        paths_by_node = (
            paths.withColumn("age", F.col("age") + 1)
            .unionByName(candidates)
            .groupBy(*node_key)
        )
        best_paths = paths_by_node.agg(
            F.min(F.struct(*initial_state)).alias("best")
        ).select(*node_key, "best.*")
        paths = scratch.supersede(paths, best_paths)
        if paths.filter("age = 0").isEmpty():
            scratch.drop(shortcuts)
            return paths.drop("age")


def _compress_chains(
    edges: DataFrame,
    roots: DataFrame,
    graph_keys: Sequence[str],
    scratch: ScratchTables,
) -> DataFrame:
    """Extend each edge to the `end` of its non-branching chain, accumulating `hops` and `rate`.

    Shortest paths never backtrack, so the reverse edge is not counted as a successor. Each iteration doubles the
    hops. If an iteration resolves no edges, the remaining unresolved edges are in cycles and cannot reach a root.
    """
    edges = edges.filter("node <> via").join(roots, [*graph_keys, "node"], "left_anti")
    edges = edges.groupBy(*graph_keys, "node", "via").agg(F.min("rate").alias("rate"))
    adjacency = edges.groupBy(*graph_keys, F.col("node").alias("end"))
    adjacency = scratch.store(
        adjacency.agg(
            F.array(F.min("via"), F.max("via")).alias("exits"),
            F.count("*").alias("size"),
        )
    )
    successors = F.array_except("exits", F.array("node"))
    first_hops = edges.withColumn("end", F.col("via")).join(
        adjacency.filter("size <= 2"), [*graph_keys, "end"], "left"
    )
    next_node = F.when(F.array_size(successors) == 1, successors[0]).alias("next")
    shortcuts = first_hops.select(
        *graph_keys, "node", "via", "end", next_node, F.lit(1).alias("hops"), "rate"
    )
    shortcuts = scratch.supersede(adjacency, shortcuts)
    prev_unresolved_count = None
    while (unresolved_count := shortcuts.filter(F.isnotnull("next")).count()) not in (
        0,
        prev_unresolved_count,
    ):
        next_shortcuts = shortcuts.selectExpr(
            *graph_keys,
            "node AS end",
            "via AS next",
            "struct(end, next, hops, rate) AS onward",
        )
        extended = shortcuts.join(
            next_shortcuts, [*graph_keys, "end", "next"]
        ).selectExpr(
            *graph_keys,
            "node",
            "via",
            "onward.end",
            "onward.next",
            "hops + onward.hops",
            "rate * onward.rate",
        )
        shortcuts = scratch.supersede(
            shortcuts, shortcuts.filter(F.isnull("next")).union(extended)
        )
        prev_unresolved_count = unresolved_count
    return shortcuts


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to `root`, the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They shorten chains geometrically and never increase the edge count.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    scratch = ScratchTables()
    edges = scratch.store(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        with ScratchTables() as step_scratch:
            edges = scratch.supersede(
                edges,
                _small_star(
                    step_scratch.store(_large_star(edges, step_scratch)), step_scratch
                ),
            )
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = scratch.store(_get_min_neighbours(edges)).withColumnRenamed(
        "node", "root"
    )
    redirected = edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )
    return redirected.distinct()


def _small_star(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = scratch.store(_get_min_neighbours(edges))
    redirected = (
        edges.join(min_neighbours, "node")
        .filter("root <> lowest")
        .select("root", "lowest")
    )
    return min_neighbours.union(redirected).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and every root maps only to itself."""
    root_assignments = edges.union(edges.select("root", "root"))
    conflicts = root_assignments.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("disputed")
    )
    return conflicts.filter("disputed").isEmpty()
