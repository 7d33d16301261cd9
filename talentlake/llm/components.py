"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest
    neighbour, then ties its smaller neighbours to it. Chains halve with each step, so the number of
    steps follows the logarithm of the longest chain. Each step works on edges in a written table.

    Returns ``node``, ``component``; an edge from a node to itself keeps that node in the result.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "edges")
        after = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    smallest = down.groupBy("a").agg(F.min("b").alias("low"))
    tied = down.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.union(smallest.select("a", F.col("low").alias("b"))).distinct()
