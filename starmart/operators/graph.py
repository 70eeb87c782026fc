"""Groups of linked keys, found with joins over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpointed
from starmart.operators.transforms import join_spread


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with the least of the node and all its others."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return join_spread(pairs, least, ["node"], "other")


def linked_groups(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b) to the smallest node it is linked with,
    directly or in steps.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    least node in reach, until every group is a star around its smallest node.
    Only edges move between tasks, so a group may be larger than any task.
    Returns node and group, one row per node that has a link to another.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())

    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_to_least(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        near = _to_least(larger)
        edges = checkpointed(
            near.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(near.select("node", F.col("least").alias("other")))
            .where("node > other").distinct())
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("group")).distinct()
    return edges.select("node", F.col("other").alias("group")).unionByName(roots)
