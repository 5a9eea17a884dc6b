"""Validate co-mentions, centrality and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np

from tests.support import assert_same_rows, run_reference_sql, table
from tickerchorus.operators import graph
from tickerchorus.plans.crowd import ticker_centrality
from tickerchorus.reports import network

EDGES_SCHEMA = "a string, b string, weight long"


def assert_solves_pagerank(centrality_df, edges):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = weight
    num_nodes = len(nodes)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    rows = sorted(centrality_df.collect())
    assert [row[:3] for row in rows] == list(
        zip(nodes, (adjacency > 0).sum(0), adjacency.sum(0))
    )
    np.testing.assert_allclose([row.centrality for row in rows], expected, rtol=1e-9)


def test_cooccurrence_counts_are_exact_for_short_and_long_lists(spark):
    rng = random.Random(5)
    tickers = [f"T{index:02d}" for index in range(60)]
    sizes = [
        1,
        2,
        network.MAX_SHORT_LIST_LENGTH,
        network.MAX_SHORT_LIST_LENGTH + 1,
        60,
    ] * 3 + [20] * (network.LISTS_PER_MATRIX + 50)
    ticker_lists = [sorted(rng.sample(tickers, size)) for size in sizes]
    expected = Counter(
        pair
        for symbols in ticker_lists
        for pair in combinations_with_replacement(symbols, 2)
    )
    counts_df = network.count_cooccurrences(
        table(spark, "tickers array<string>", [(symbols,) for symbols in ticker_lists])
    )
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_centrality_matches_pagerank_on_shared_tables(spark, tables):
    edges = [
        row[:3] for row in run_reference_sql("ticker_co_mentions", tables).fetchall()
    ]
    assert_solves_pagerank(ticker_centrality(spark, tables), edges)


def test_centrality_of_skewed_star_and_disconnected_pair_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 0)
    edges = [("hub", f"leaf{index}", 10**index) for index in range(9)] + [("x", "y", 1)]
    assert_solves_pagerank(graph.centrality(table(spark, EDGES_SCHEMA, edges)), edges)


def test_connected_components_of_long_chains(spark):
    nodes = [f"{index:03d}" for index in range(200)]
    ordered = nodes[:100]
    shuffled = random.Random(1).sample(nodes[100:], 100)
    edges_df = table(
        spark,
        "a string, b string",
        [*pairwise(ordered), *pairwise(shuffled), ("001", "000")],
    )
    assert_same_rows(
        graph.connected_components(edges_df), [(node, node[0] + "00") for node in nodes]
    )


def test_empty_graph_returns_empty_results(spark):
    assert graph.centrality(table(spark, EDGES_SCHEMA, [])).isEmpty()
    assert graph.connected_components(table(spark, EDGES_SCHEMA, [])).isEmpty()
