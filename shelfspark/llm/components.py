"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge to another.

    ``edges`` has columns ``a`` and ``b``. Every round links each node's larger
    neighbours to its smallest one, then each node and its smaller neighbours to
    the smallest of them, until every node hangs on one that hangs on none. No
    node's neighbours are ever collected.
    """
    pairs = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(pairs):
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(small, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = materialize(moved.union(small.select("a", "least")).toDF("a", "b").distinct())
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _settled(pairs: DataFrame) -> bool:
    """Whether every node hangs on a single one, which hangs on none."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        pairs.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return ends.where("hangs + holds > 1").isEmpty()
