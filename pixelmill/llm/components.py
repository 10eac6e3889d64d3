"""Connected components of a graph whose edges are (high, low) pairs of integers, with high > low."""

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.operators.joins import join_lookup
from pixelmill.sources.storage import observe_metrics, materialize, snapshot


def compute_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one (node, root) edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _with_min_neighbour(edges: DataFrame, node_col: str, salt_col: str) -> DataFrame:
    """Add ``least``, the minimum neighbour smaller than ``node_col``, or null if none. Skewed nodes are salted."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")
    return join_lookup(edges, min_neighbours, [node_col], "left", salt_by=salt_col)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step, flagging changed edges as ``moved``."""
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    large_star = _with_min_neighbour(edges, "low", "high").select(
        high,
        F.coalesce(min_neighbour, low).alias("low"),
        min_neighbour.isNotNull().alias("moved"),
    )
    small_star = _with_min_neighbour(large_star, "high", "low").select(
        F.when(low == min_neighbour, high).otherwise(low).alias("high"),
        min_neighbour.alias("low"),
        (F.col("moved") | (low != min_neighbour)).alias("moved"),
    )
    return small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    Alternates large-star and small-star steps until only stars remain (Kiveris et al., 2014). The edge count never
    grows, and a chain of n nodes converges in about log n iterations. Each iteration is written to a table because
    a checkpoint would propagate Spark's size estimate, which each join squares until computing it stalls planning.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(snapshot(edges.distinct()))
        while True:
            contracted, observation = observe_metrics(
                _contract_edges(edges), moved=F.count_if("moved")
            )
            edges = stack.enter_context(snapshot(contracted))
            if not observation.get["moved"]:
                return materialize(edges.select("high", "low").toDF("node", "root"))
