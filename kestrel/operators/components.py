"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root, packed

# Up to this many links, a side of a join may be broadcast.
SMALL = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Each round points the larger neighbours of a node at its smallest one, then does the same
    with the smaller neighbours, until no edge changes; every component is then a star around
    its smallest node. Neighbours are only ever reduced to a minimum, never gathered, and each
    round is written to the checkpoint folder. No edges give no rows; loops and nulls are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where("a > b").distinct().checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before, n = now, 2 * now[0]
        both = packed(edges.union(edges.select("b", "a")), n)
        edges = _star(both, F.col("a") > F.col("node"), n)
        edges = _star(edges, F.lit(True), n).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _star(pairs: DataFrame, keep, n: int) -> DataFrame:
    """Link the neighbours ``b`` of every node ``a``, and the node, to the smallest of them all; about ``n`` rows.

    Sizes estimated for links are too low, so only tables known to be small may be sent to every task.
    """
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    if n > SMALL:
        lowest = lowest.hint("merge")
    linked = pairs.select(F.col("a").alias("node"), F.col("b").alias("a")).join(lowest, "node").where(keep)
    linked = linked.select("a", F.col("low").alias("b"))
    own = lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return packed(packed(linked.union(own).where("a > b"), n).distinct(), n)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
