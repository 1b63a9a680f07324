"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest id.

    Each step ties the neighbours of every node to the smallest of them, first
    those above the node, then those below.  The graph becomes a set of stars
    in a number of steps that grows with the logarithm of its longest path.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = written(below.union(least.select("a", "low")).distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
