"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import release, store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with an edge.

    ``edges`` has the bigint columns ``a`` and ``b``; direction, repeats and loops do not
    matter, and edges with a null are left out. Alternates two steps until nothing changes:
    each node links its larger neighbours, then its smaller ones, to the smallest node around
    it. Edges never grow in number, and a chain of n nodes takes about log n rounds.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return store(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct(), "edges")

    def mark(table: DataFrame) -> tuple:
        return tuple(table.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = tidy(edges)
    state = mark(current)
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = tidy(both.where("b > a").join(least, "a").select("b", F.col("m").alias("a")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = tidy(larger.join(least, "a").select(F.col("b").alias("a"), "m")
                       .union(least).toDF("a", "b"))
        release(current, larger)
        current, before, state = smaller, state, mark(smaller)
        if state == before:
            break
    return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        current.select("b", "b").distinct())
