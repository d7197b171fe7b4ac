"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from starling.llm.tables import store


def link_nodes(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add links ``left`` - ``right`` to a graph of which ``root`` holds, for each node,
    the smallest one reachable (itself while it has no links). Returns the new ``root``."""
    root = root.copy()
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (above := root[root]).tobytes() != root.tobytes():
            root = above
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of
    ``links(a, b)``.

    Alternates two steps until nothing changes: every node hands its smallest neighbour
    to its larger neighbours, then to its smaller ones. Links stay as many or become
    fewer, and a few rounds suffice even for long chains. Each round is stored.
    """
    def smallest_neighbour(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("_least"))
        # another name for the key, so that the join deals out both sides and can split a hub
        least = least.select((F.col("a") + F.lit(0)).alias("_a"), F.least("a", "_least").alias("_least"))
        return pairs.join(least, F.col("a") == F.col("_a"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = store(links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = (smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
              .distinct())
        up = store(up, "links")
        down = smallest_neighbour(up)
        links = store(down.select(F.col("b").alias("a"), F.col("_least").alias("b"))
                      .unionAll(down.select("a", F.col("_least").alias("b")))
                      .where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select("b", "b").distinct())
