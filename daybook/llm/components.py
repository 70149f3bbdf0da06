"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import staged


def are_stars(edges: DataFrame) -> bool:
    """Whether each node of the distinct edges (a, b) is either an ``a`` with no other edge or only ever a ``b``."""
    upward = F.array(F.struct(F.col("a").alias("node"), F.lit(True).alias("hangs")), F.struct(F.col("b").alias("node"), F.lit(False).alias("hangs")))
    nodes = edges.select(F.explode(upward).alias("end")).groupBy("end.node").agg((F.max("end.hangs") & (F.count(F.lit(1)) > 1)).alias("open"))
    return not nodes.agg(F.max("open")).first()[0]


def connected(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of an edge (a, b) but the roots.

    Alternates two steps that hang nodes onto smaller ones: each node's larger
    neighbours onto its smallest, then its smaller ones. Components become stars
    after a number of rounds that grows with the logarithm of their size, and edges
    that are stars from the start need none. Every round is written, so a lost
    executor repeats one round at most.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = staged(smaller.where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
