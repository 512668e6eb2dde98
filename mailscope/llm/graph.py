"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.session import cut_lineage


def connected(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``root``; the root of a component is listed as its own
    node. Edges are rewired to the smallest neighbour, first from the side of the
    larger nodes and then from the side of the smaller ones, until every component
    is a star. The number of rounds grows with the logarithm of the longest path.
    Edges from a node to itself and null nodes are ignored.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                              .alias("e")).select("e.a", "e.b")
        edges = cut_lineage(small.where("a <> b").distinct())
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
