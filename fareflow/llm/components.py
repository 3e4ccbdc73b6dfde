"""Connected components by alternating large-star and small-star.

Each round rewires edges towards the smallest vertex near them; the number of
rounds grows with the logarithm of a component's size. All work is grouping and
joining of edge rows; minima are combined before each shuffle and no vertex's
neighbours are gathered into one row, so a vertex with very many edges is safe.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.staging import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over (u, v) edges with u > v.

    Large star: connect every larger neighbour of a vertex to its smallest
    neighbour (or itself). Small star: connect every smaller neighbour, and the
    vertex, to the smallest.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = both.join(least, "u")
    if large:
        out = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return out.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of the (a, b) edges; component is its smallest vertex.

    Rows with a null end or equal ends link nothing and are ignored; repeated and
    reversed edges count once. An empty table gives an empty result.
    """
    current = stage(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    mark = None
    while True:
        current = stage(_star(_star(current, large=True), large=False), "edges")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())


def connecting_pairs(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(root, member) positions that connect the vertices of a symmetric boolean matrix as its links do."""
    waiting, found = np.ones(len(links), dtype=bool), [(np.zeros(0, dtype=np.int64),) * 2]
    for start in range(len(links)):
        if waiting[start]:
            reached, front = np.zeros(len(links), dtype=bool), np.array([start])
            while len(front):
                reached[front] = True
                front = np.flatnonzero(links[front].any(axis=0) & ~reached)
            waiting &= ~reached
            reached[start] = False
            found.append((np.full(reached.sum(), start), np.flatnonzero(reached)))
    return np.concatenate([root for root, _ in found]), np.concatenate([member for _, member in found])
