"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id, ``component``, for every ``id`` on an edge of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. The graph
    shrinks to stars in a number of rounds that grows with the logarithm of its
    size; every round is a written table. The hints keep tables with a row per
    node out of the driver, where broadcasts of many rounds would add up.
    """
    link = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    a, b = F.col("a"), F.col("b")
    edges = stage(edges.select(link(a, b).alias("e")).select("e.*").where("a > b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
        larger = (both.where("b > a").join(least.hint("merge"), "a").select(b.alias("a"), F.col("least").alias("b")))
        larger = stage(larger.union(edges.join(least.hint("merge"), "a").where("least < a").select("a", F.col("least").alias("b")))
                       .distinct(), "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        known = larger.join(least.hint("merge"), "a")
        edges = stage(known.where("b > least").select(b.alias("a"), F.col("least").alias("b"))
                      .union(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(b.alias("id")).distinct()
    return edges.select(a.alias("id"), b.alias("component")).union(roots.select("id", F.col("id").alias("component")))
