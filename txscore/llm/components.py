"""Groups of linked things, found without bringing a group together in one task.

``linked_components`` finds the links first: members that share a bucket are
compared, and a large group of similar members costs a number of rows that
grows with its size, not with its square.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscore.operators.components import components

Near = Callable[[str, str], Column]


def meeting(members: DataFrame) -> DataFrame:
    """The rows of ``members`` that share their ``bucket`` with another ``node``."""
    # A window needs one shuffle; a join with the buckets' figures would shuffle all members twice.
    bucket = Window.partitionBy("bucket")
    ends = members.select("*", F.min("node").over(bucket).alias("low"), F.max("node").over(bucket).alias("high"))
    return ends.where("low < high").drop("low", "high").checkpoint()


def linked_components(members: DataFrame, near: Near, confirmed: Callable[[DataFrame], DataFrame] = DataFrame.distinct) -> DataFrame:
    """Components of the members that share a ``bucket`` and are ``near``.

    ``members`` has ``bucket``, ``node``, ``weight`` (a bucket's heaviest member
    is its first centre) and whatever columns ``near(a, b)`` compares, where
    ``a`` and ``b`` are the aliases of the two sides. ``confirmed`` may drop
    pairs (``a``, ``b``) by a check that needs more than these columns. Returns
    ``(node, component)`` for every node that has a link.

    First every member is compared with its bucket's centre only, which joins
    a large group of similar members with as many rows as it has members. Then
    every pair of a bucket whose members are still in different components is
    compared, so that no link between components is lost. A pair of different
    components has at least one member outside the bucket's largest component,
    and only such members are matched with the others.
    """
    own = [c for c in members.columns if c != "bucket"]
    centres = members.groupBy("bucket").agg(F.max_by(F.struct(*own), F.struct("weight", "node")).alias("c")).select("bucket", "c.*")
    to_centre = (
        members.alias("x").join(centres.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.node") != F.col("y.node")) & near("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    first = components(confirmed(to_centre))
    placed = members.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (
        placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1").select("bucket", "largest")
    )
    open_members = placed.join(largest, "bucket").checkpoint()
    across = (
        open_members.where("component <> largest").alias("x").join(
            open_members.alias("y"),
            (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.component") != F.col("y.component"))
            & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node")))
            & near("x", "y"),
        )
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    return components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(confirmed(across)))
