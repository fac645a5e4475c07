"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.corpus import stored


def connected(pairs: DataFrame) -> DataFrame:
    """``id, component``: each id of the pairs ``a, b`` with the smallest id it can reach.

    Alternates two star steps until nothing moves: every node points its larger neighbours,
    then its smaller ones, at the smallest neighbour it knows. Chains shrink by half at
    each turn. Each step groups and joins on ids. The links of a large component meet at its root: one
    short row per member, in one task unless adaptive execution splits the join. Each turn is stored, which keeps plans short.
    """
    edges = pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        edges = stored(narrow.union(least.select("a", "low")).distinct(), "components")
    # Every edge now leads from a node to the root of its star.
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
