"""Connected components of a graph whose edges are rows, and the local form of it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.session import checkpoint_frame


def local_forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions reaches over the given links."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; nodes are longs.

    ``component`` is one of the component's own nodes. Each round points every
    node at one neighbour and merges it into that neighbour, which leaves a
    smaller graph; the pointers are then followed through all rounds. The first
    round points at the smallest neighbour, so stars around their smallest node
    vanish at once. Later rounds compare scrambled values, which also shortens
    long chains by a constant share each time. A node with very many links is
    only ever aggregated over, or looked up. Loops and null ends are ignored; no
    edges give no rows.
    """
    edges = edges.where("a <> b").select("a", "b").distinct()
    pointers: list[DataFrame] = []
    edges = checkpoint_frame(edges, "edges")
    while not edges.isEmpty():
        scrambled = F.xxhash64("n", F.lit(len(pointers))) if pointers else F.col("n")
        ends = edges.select("a", F.col("b").alias("n")).union(edges.select(F.col("b"), F.col("a")))
        both = ends.union(edges.select("a", "a")).union(edges.select("b", "b"))
        pointer = both.groupBy(F.col("a").alias("node")).agg(F.min_by("n", scrambled).alias("to"))
        pointers.append(checkpoint_frame(pointer, "pointers"))
        of_a = pointers[-1].select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        of_b = pointers[-1].select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        merged = edges.join(of_a, "a").join(of_b, "b").where("to_a <> to_b")
        merged = merged.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        edges = checkpoint_frame(merged.distinct(), "edges")
    if not pointers:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = pointers[0].select("node", F.col("to").alias("component"))
    for later in pointers[1:]:
        step = later.select(F.col("node").alias("component"), "to")
        found = found.join(step, "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
    return found
