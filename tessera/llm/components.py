"""Connected components of an edge table, without gathering a graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.staging import checkpoint


def _with_least(edges: DataFrame) -> DataFrame:
    """Each (u, v) with the least neighbour of u, or u itself where that is smaller."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node either hangs on one smaller node or has others hanging on it, never both."""
    ends = edges.selectExpr("u AS node", "1 AS up", "0 AS down").union(edges.selectExpr("v", "0", "1"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b: long) with the least node they can reach.

    Returns (node, component), one row per node that has an edge to another
    node. Null ends and loops are ignored; no edges give no rows. Large-star
    and small-star steps alternate: each hangs neighbours on a smaller node,
    which needs a number of steps that grows with the logarithm of the longest
    chain. Minima are aggregated before the shuffle, and every step is written
    to the shared folder, so a lost executor repeats one step only. They end when
    every node hangs on the least of its component.
    """
    now = checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                     .distinct(), "edges")
    while not _are_stars(now):
        both = now.union(now.select("v", "u"))
        large = (_with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        starred = _with_least(large)
        now = checkpoint(starred.select(F.col("v").alias("u"), F.col("m").alias("v"))
                         .union(starred.select("u", "m")).where("u <> v").distinct(), "edges")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
