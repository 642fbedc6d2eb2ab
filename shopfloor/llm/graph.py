"""Connected components of a link table, and of the links within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches over the links (a, b).

    Returns (node, component) for every node that is not itself the smallest of
    its component. Links with a null end and links from a node to itself count
    for nothing; repeated links count once.

    Alternating large and small stars: in each round every node hands its
    smallest neighbour to the others, which takes about log(nodes) rounds. A
    node's minimum is taken before the shuffle and written down, so a node with
    a large part of all links is split over tasks.
    """
    ends = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a <> b")
    stars = settled(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "stars")
    while not _is_star_forest(stars):
        both = stars.union(stars.select("low", "node"))
        smallest = _smallest(both)
        large = both.join(smallest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = settled(large.where("node <> low").distinct(), "stars")
        smallest = _smallest(large)
        small = large.join(smallest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        small = small.union(smallest.select("node", "least"))
        stars = settled(small.where("node <> low").distinct(), "stars")
    return stars.select("node", F.col("low").alias("component"))


def _smallest(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    return settled(least.select("node", F.least("node", "least").alias("least")), "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether each node has one parent and no parent has one itself."""
    if not edges.groupBy("node").count().where("count > 1").isEmpty():
        return False
    parents = edges.select(F.col("low").alias("node")).distinct()
    return edges.join(parents, "node", "left_semi").isEmpty()


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n positions, the smallest position that the given links reach."""
    low = np.arange(n)
    while True:
        a, b = low[left], low[right]
        open_ = a != b
        if not open_.any():
            return low
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low != (up := low[low])).any():
            low = up
