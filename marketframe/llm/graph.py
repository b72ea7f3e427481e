"""Links between rows: counts and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.tables import stored


def linked_rows(near: np.ndarray, nodes: np.ndarray, copies: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For each node its neighbours in ``near``, copies counted, and one node of its component here."""
    root = np.arange(len(nodes))
    while True:
        lowest = np.minimum(root, np.where(near, root[None, :], len(nodes)).min(axis=1, initial=len(nodes)))
        lowest = lowest[lowest]
        if (lowest == root).all():
            break
        root = lowest
    yield from zip(nodes.tolist(), (near @ copies).tolist(), nodes[root].tolist(), strict=True)


def _are_stars(links: DataFrame) -> bool:
    """Whether each node is either a centre or hangs on one centre only."""
    ends = links.select(F.col("a").alias("n"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    counted = ends.groupBy("n").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return counted.filter("hangs > 1 or hangs = 1 and holds = 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b), as (node, component).

    ``component`` is the smallest node that can be reached. Alternates the
    large-star and small-star steps, which keep the number of edges within the
    input's and need a number of passes that grows with the logarithm of the
    longest chain; edges that already lead to one centre need none. Every pass is
    stored. Nodes without an edge to another node are not returned; null ends are
    ignored.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    )
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        links = stored(small.select("e.a", F.col("e.low").alias("b")).filter("a != b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
