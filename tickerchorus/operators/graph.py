"""Centrality and connected components of an undirected graph stored as an edge DataFrame.

Edges have the columns ``a`` and ``b``. Both algorithms iterate with shuffles and reliable
checkpoints; only a few aggregates per iteration are collected to the driver.
"""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickerchorus.runtime import materialize

# Broadcast one value per node up to this node count; larger graphs shuffle the edges instead.
MAX_BROADCAST_NODES = 200_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)), "*").drop("a", "b")


def centrality(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iter: int = 200,
) -> DataFrame:
    """Compute weighted PageRank: one row per ``node`` with its ``neighbours``, ``strength`` and ``centrality``.

    On an undirected graph the PageRank equations are symmetric once each rank is divided by its
    node's strength. The conjugate gradient variant of Chronopoulos and Gear (1989) solves them with
    one pass per iteration and converges in far fewer iterations than power iteration.

    Ranks are scaled to a mean of 1, where the largest residual divided by ``1 - damping`` bounds the
    relative error of every rank, so all are within ``tolerance`` of the exact solution.
    """
    adjacency = materialize(symmetrize_edges(edges))
    state = (
        adjacency.groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumns(
            {
                "residual": F.lit(1 - damping),
                **dict.fromkeys(("rank", "direction", "effect"), F.lit(0.0)),
            }
        )
    )
    num_nodes = state.count()
    output_columns = [
        "node",
        "neighbours",
        "strength",
        (F.col("rank") / max(num_nodes, 1)).alias("centrality"),
    ]
    if not num_nodes:
        return state.select(output_columns)
    residual = F.col("residual")
    strength = F.col("strength")
    residual_matvec = residual - damping * F.col("inflow")
    metrics = [
        F.max(F.abs(residual)).alias("worst"),
        F.sum(residual * residual / strength).alias("error"),
        F.sum(residual * residual_matvec / strength).alias("curvature"),
    ]
    prev_error = prev_alpha = None
    for _ in range(max_iter):
        observation = Observation()
        state = materialize(
            _with_inflow(state, adjacency, residual / strength, num_nodes).observe(
                observation, *metrics
            )
        )
        max_residual, error, curvature = itemgetter("worst", "error", "curvature")(
            observation.get
        )
        if max_residual <= tolerance * (1 - damping):
            return state.select(output_columns)
        beta = error / prev_error if prev_error else 0.0
        alpha = error / (curvature - (beta * error / prev_alpha if beta else 0.0))
        direction = residual + beta * F.col("direction")
        direction_matvec = residual_matvec + beta * F.col("effect")
        updates = {
            "rank": F.col("rank") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = state.withColumns(
            {"direction": direction, "effect": direction_matvec, **updates}
        ).drop("inflow")
        prev_error, prev_alpha = error, alpha
    raise RuntimeError(
        f"Centrality did not reach a tolerance of {tolerance} in {max_iter} steps."
    )


def _with_inflow(
    nodes: DataFrame, edges: DataFrame, outflow: Column, num_nodes: int
) -> DataFrame:
    """Add ``inflow``: the edge-weighted sum of the neighbours' ``outflow``."""
    senders = nodes.select("node", outflow.alias("outflow"))
    messages = edges.join(
        senders.hint("broadcast" if num_nodes <= MAX_BROADCAST_NODES else "merge"),
        "node",
    ).select(
        F.col("neighbour").alias("node"),
        (F.col("outflow") * F.col("weight")).alias("inflow"),
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in nodes.columns if name != "node"
    ]
    combined = messages.unionByName(nodes, allowMissingColumns=True)
    return combined.groupBy("node").agg(
        *passthrough_aggs, F.sum("inflow").alias("inflow")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node ID of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), which converge in
    roughly O(log n) iterations even on a long chain.
    """
    stars = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).filter("a <> b")
    while True:
        stars = materialize(_small_star(_large_star(stars)))
        if _is_star_forest(stars):
            min_node = F.least("node", F.min("neighbour"))
            return (
                symmetrize_edges(stars).groupBy("node").agg(min_node.alias("component"))
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    min_node = F.least("node", F.min("neighbour").over(Window.partitionBy("node")))
    edges_with_min = symmetrize_edges(edges).withColumn("b", min_node)
    return edges_with_min.filter("neighbour > node").select(
        F.col("neighbour").alias("a"), "b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = edges.withColumn(
        "lowest", F.min("b").over(Window.partitionBy("a"))
    )
    src = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b"))
    return edges_with_min.select(src.alias("a"), F.col("lowest").alias("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the centre of a star or a leaf of exactly one star."""
    nodes = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter("links > 1 and lowest < node").isEmpty()
