"""Connected components of large graphs given as edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import saved


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer edges that connect the same nodes: each node with the least node it reaches."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, root[left], low)
        np.minimum.at(after, root[right], low)
        after = after[after]
        if np.array_equal(after, root):
            break
        root = after
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of each node ``a``, and the node, to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``edges(a, b)`` that isn't its component's least.

    Alternates two steps until nothing changes: link larger neighbours to the
    least neighbour, then smaller ones. Each keeps components whole and never adds
    edges, and a logarithmic number of rounds suffices. Edges stay distributed;
    the driver sees a count and a checksum per round.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = saved(edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), "edges")
    state = None
    while True:
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after
        both = edges.union(edges.select("b", "a"))
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _towards_least(large.distinct())
        ends = F.explode(F.array("a", "b")).alias("a")
        edges = saved(small.select(ends, F.col("least").alias("b")).where("a <> b").distinct(), "edges")
