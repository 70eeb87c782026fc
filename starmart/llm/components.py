"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.workspace import join_salted, stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with the least of the node and all its others."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return join_salted(pairs, least, ["node"], "other")


def components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b) to the smallest node it is connected with.

    Every round first hangs each node's larger neighbours, then its smaller ones,
    on the least node in reach; the edges end as stars around each component's
    smallest node.  No task sees a whole component.  Returns node and component;
    nodes without links to others are absent.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "edges")
    mark = lambda e: tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
    before = mark(edges)
    while True:
        ways = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        high = (_to_least(ways).where("other > node")
                .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        near = _to_least(high)
        low = near.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            near.select("node", F.col("least").alias("other"))).where("node > other").distinct()
        edges = stored(low, "edges")
        now = mark(edges)
        if now == before:
            return edges.select("node", F.col("other").alias("component"))
        before = now
