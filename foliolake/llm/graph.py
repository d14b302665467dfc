"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.session import stage_table


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (columns a, b): the least node reachable.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond"), which keep the edge count from growing and need few
    rounds even on long chains.  Each round is written to the shared checkpoint
    folder, so a lost executor costs at most one round.
    """
    current, before = stage_table(edges.where("a != b").select("a", "b"), "edges"), None
    while True:
        state = current.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state["n"] == 0 or state == before:
            break
        before = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = stage_table(small.union(least).distinct(), "edges")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b")).distinct())
