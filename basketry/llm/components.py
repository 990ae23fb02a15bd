"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a`` and ``b``, no nulls).

    The root is the smallest node of the component.  Each round points the
    larger neighbours of every node, then the smaller ones, to the smallest
    neighbour it knows; rounds grow with the logarithm of the longest path.
    Edges never leave the executors and no more of them arise than there were.
    """
    edges = checkpointed(edges.where("a != b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(low, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
        edges = checkpointed(smaller.select("edge.*").where("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Tells two sets of edges apart whatever their order."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
