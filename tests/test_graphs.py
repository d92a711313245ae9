"""Shortest paths, connected components and triangles, checked against brute-force searches."""

import itertools
import random

import pytest

from twintape.operators import assets
from twintape.operators.graphs import find_connected_components, find_shortest_paths
from twintape.storage.scratch import ScratchTables

from tests.support import day, make_df, collect_sorted_rows

MARKETS_SCHEMA = "key_name string, base string, quote string"


def make_markets_df(*pairs):
    return make_df(
        [(base + quote, base, quote) for base, quote in pairs], MARKETS_SCHEMA
    )


def test_connected_components_handle_long_chain_star_and_self_loop():
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((300, n) for n in range(200, 260)),
        (7000, 7000),
        (500, 501),
        (501, 500),
    ]
    expected = (
        [(n, 0) for n in range(100)]
        + [(n, 200) for n in [*range(200, 260), 300]]
        + [(500, 500), (501, 500)]
    )
    assert (
        collect_sorted_rows(
            find_connected_components(make_df(edges, "one int, other int"))
        )
        == expected
    )


def test_conversion_routes_are_undirected_and_ties_break_by_lowest_asset():
    symbols = ["A/H", "B/H", "C/H", "X/B", "X/A", "X/Y", "Z/Y", "I/J", "N/", "P/Q/H"]
    symbols_df = make_df(
        [("anchor", symbol) for symbol in symbols], "venue string, symbol string"
    )
    assert collect_sorted_rows(
        assets.find_conversion_routes(symbols_df), "asset", "hops", "next_asset"
    ) == [
        ("A", 1, "H"),
        ("B", 1, "H"),
        ("C", 1, "H"),
        ("H", 0, None),
        ("I", None, None),
        ("J", None, None),
        ("X", 2, "A"),
        ("Y", 3, "X"),
        ("Z", 4, "Y"),
    ]


def test_200_hop_chain_converges_in_few_iterations(monkeypatch):
    store_calls = itertools.count()
    original_store = ScratchTables.store
    monkeypatch.setattr(
        ScratchTables,
        "store",
        lambda *args: (next(store_calls), original_store(*args))[1],
    )
    symbols = ["X/A000", *(f"A{n + 1:03}/A{n:03}" for n in range(200))]
    routes_df = assets.find_conversion_routes(
        make_df(
            [("anchor", symbol) for symbol in symbols], "venue string, symbol string"
        )
    )
    expected = [(f"A{n + 1:03}", n + 1, f"A{n:03}") for n in range(200)]
    assert (
        collect_sorted_rows(routes_df, "asset", "hops", "next_asset")[1:-1] == expected
    )
    assert next(store_calls) < 20


def test_shortest_paths_match_bfs_on_chains_branches_and_cycles():
    rng, edges, expected = random.Random(6), [], []
    for graph_id in range(40):
        nodes = [f"{n:02}" for n in range(30)]
        rates = {
            (node, rng.choice(nodes)): rng.uniform(0.5, 2)
            for node in nodes + nodes[: graph_id // 2]
        }
        if graph_id % 2:
            rates |= {(via, node): 1 / rate for (node, via), rate in rates.items()}
        edges += [(graph_id, *edge, rate) for edge, rate in rates.items()]
        visited = {"00": (0, None, 1.0)}
        for hops, (node, via) in itertools.product(range(30), sorted(rates)):
            if node not in visited and via in visited and visited[via][0] == hops:
                visited[node] = (hops + 1, via, rates[node, via] * visited[via][2])
        expected += [
            (graph_id, node, hops, via, pytest.approx(value))
            for node, (hops, via, value) in sorted(visited.items())
        ]
    roots_df = make_df(
        [(graph_id, "00") for graph_id in range(40)], "graph int, node string"
    )
    paths_df = find_shortest_paths(
        make_df(edges, "graph int, node string, via string, rate double"),
        roots_df,
        ["graph"],
    )
    assert (
        collect_sorted_rows(paths_df, "graph", "node", "hops", "via", "value")
        == expected
    )


def test_asset_values_use_same_day_closes_and_never_invert_a_pair():
    closes = [("AU", 1, 2.0), ("BU", 1, 7.0), ("BA", 1, 3.0), ("UV", 1, 5.0)]
    closes += [("AU", 2, 2.0), ("BU", 2, 0.0), ("BA", 2, 3.0), ("BA", 3, 3.0)]
    candles_df = make_df(
        [(key, day(n), close) for key, n, close in closes],
        "key_name string, day date, close double",
    )
    assert collect_sorted_rows(
        assets.compute_daily_asset_values(
            make_markets_df("AU", "BU", "BA", "UV"), candles_df
        )
    ) == [
        ("A", day(1), "U", 2.0, 1, "U"),
        ("A", day(2), "U", 2.0, 1, "U"),
        ("B", day(1), "U", 7.0, 1, "U"),
        ("B", day(2), "U", 6.0, 2, "A"),
    ]


def test_triangles_match_brute_force_search():
    nodes = "ABCDEFGHIJ"
    edges = set(random.Random(4).sample(list(itertools.product(nodes, repeat=2)), 35))
    edges |= {("A", quote) for quote in nodes}
    expected = [
        (x + a, b, x + b, b + a)
        for x, a, b in itertools.permutations(nodes, 3)
        if {(x, a), (x, b), (b, a)} <= edges
    ]
    assert collect_sorted_rows(
        assets.find_market_triangles(make_markets_df(*edges))
    ) == sorted(expected)
