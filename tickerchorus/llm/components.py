"""Connected components for skewed graphs, where one component may contain a large share of all nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickerchorus.llm import frames
from tickerchorus.runtime import materialize

EDGES_PER_TASK = 1_000_000


def reduce_to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a star forest that links each node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum nodes themselves are omitted.

    ``edges`` has integer columns ``a`` and ``b``, with ``a > b``. Alternates the large-star and small-star steps of
    Kiveris et al. (SoCC 2014) until no edge changes. Minimum neighbours are computed by partial aggregation and
    joined back in a way that lets Spark split skewed keys, so no task has to hold all edges of a high-degree node.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = materialize(edges)
    num_edges = num_changes = edges.count()
    while num_changes:
        num_partitions = max(parallelism, num_edges // EDGES_PER_TASK)
        edges, _, large_star_changes = _checkpoint_step(
            _large_star(edges, num_edges), num_partitions
        )
        edges, num_edges, small_star_changes = _checkpoint_step(
            _small_star(edges, num_edges), num_partitions
        )
        num_changes = large_star_changes + small_star_changes
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _find_min_neighbours(edges: DataFrame, num_edges: int, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("a").alias(join_key)).agg(
        F.min("b").alias("lowest")
    )
    # Spark splits a skewed key only if both sides are shuffled for the join, which the checkpoint ensures.
    return (
        F.broadcast(min_neighbours)
        if 16 * num_edges <= frames.MAX_BROADCAST_BYTES
        else materialize(min_neighbours)
    )


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    joined = edges.join(_find_min_neighbours(edges, num_edges, "b"), "b", "left")
    return joined.select(
        "a", F.coalesce("lowest", "b").alias("b"), F.isnotnull("lowest").alias("moved")
    )


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    is_changed = F.col("b") != F.col("lowest")
    source = F.when(is_changed, F.col("b")).otherwise(F.col("a"))
    joined = edges.join(_find_min_neighbours(edges, num_edges, "a"), "a")
    new_edges = joined.select(
        source.alias("a"), F.col("lowest").alias("b"), is_changed.alias("moved")
    )
    return new_edges.groupBy("a", "b").agg(F.bool_or("moved").alias("moved"))


def _checkpoint_step(
    step_df: DataFrame, num_partitions: int
) -> tuple[DataFrame, int, int]:
    """Checkpoint a step's edges and return them with the total and changed edge counts."""
    observation = Observation()
    observed_df = step_df.observe(
        observation, F.count("*").alias("links"), F.count_if("moved").alias("moved")
    )
    edges = materialize(observed_df.drop("moved").coalesce(num_partitions))
    return edges, observation.get["links"], observation.get["moved"]
