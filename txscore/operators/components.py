"""Groups of linked things (a distributed union-find), found without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``: of one orderable type).

    ``component`` is the smallest node reachable, the node itself included.
    Links holding NULL, links of a node to itself and repeated links are fine;
    a node that has only links to itself is not returned.

    Each pass hangs the larger neighbours of every node below its smallest
    neighbour, then the smaller ones. The links become stars after a number of
    passes that grows with the logarithm of the longest chain.
    """
    stars = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return _with_centres(stars)
        before = state
        stars = _hang_smaller(_hang_larger(stars)).checkpoint()


def _hang_larger(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
    return (
        both.where("low > node")
        .join(lowest, "node")
        .select(F.col("low").alias("node"), F.least("lowest", "node").alias("low"))
        .distinct()
    )


def _hang_smaller(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = stars.join(lowest, "node").where("low <> lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return lowest.select("node", F.col("lowest").alias("low")).union(moved).distinct()


def _with_centres(stars: DataFrame) -> DataFrame:
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).union(centres)
