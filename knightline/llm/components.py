"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.session import written_copy


def _stars(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one, itself included."""
    both = written_copy(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    lowest = written_copy(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _shorter(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = written_copy(edges.distinct(), "edges")
    lowest = written_copy(down.groupBy("a").agg(F.min("b").alias("low")), "lowest")
    moved = down.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable, for every node but the roots themselves.

    ``edges`` holds two number columns ``a`` and ``b`` in either order; edges from
    a node to itself and repeated edges change nothing. Alternating two ways of
    moving links towards smaller nodes ends in one star per component after a
    number of passes that grows with the logarithm of the graph. Every pass
    starts from tables written to the checkpoint folder.
    """
    held = written_copy(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        sign = held.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == before or not sign[0]:
            return held.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = sign
        held = written_copy(_shorter(_stars(held)), "edges")
