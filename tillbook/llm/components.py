"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node on an edge ``a``-``b``.

    Alternating stars: each node's larger neighbours are tied to its smallest one, then its
    smaller neighbours are, until all edges lead to the smallest node. Every round is two
    aggregations and two joins; the number of rounds grows with the logarithm of the longest path.
    """
    stars = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.unionByName(stars.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").where("b != low").selectExpr("b AS a", "low AS b")
        stars = checkpointed(inner.unionByName(lowest.selectExpr("a", "low AS b")).distinct())
    return stars.selectExpr("a AS node", "b AS component").unionByName(stars.selectExpr("b AS node", "b AS component").distinct())
