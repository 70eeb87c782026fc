"""Rendezvous hashing of stable record keys over weighted shards.

Each record draws one number per shard from its key and the shard's number and
goes to the shard with the best draw.  Adding a shard leaves all other draws as
they were, so records move only into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.workspace import stored


def _draw(key: list[Column], shard: int, weight: float) -> Column:
    """A shard's bid for a record: exponential with rate 1 / weight, negated."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    return F.struct((F.log(uniform) / F.lit(float(weight))).alias("bid"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: list[Column], weights: list[float]) -> Column:
    """The shard of a record, from its key and the shards' weights alone."""
    if len(weights) == 1:
        return F.lit(0)
    return F.greatest(*[_draw(key, i, w) for i, w in enumerate(weights)])["shard"]


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in column ``name``.

    Rows are counted per input partition and group, the counts are summed up to
    a start for each partition, and rows are numbered within their partition, so
    no task needs a whole group.
    """
    placed = stored(rows.select("*", F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id().alias("_row")), "numbered")
    counts = placed.groupBy("_part", group).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_part", group).orderBy("_row"))
    return (placed.withColumn("_own", own).join(starts, ["_part", group])
            .withColumn(name, F.col("_start") + F.col("_own") - 1)
            .drop("_part", "_row", "_own", "_start"))


def shard_records(records: DataFrame, key: str, text: str, weights: list[float]) -> DataFrame:
    """Assign each record to a shard and a place in it.

    Returns the key column, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (always ``key``), ``shard``, ``slot`` (gapless from 0
    within the shard) and ``grown_shard``, the shard if one more of mean weight
    were added.  A null text counts as empty.  Rows that share a key, null
    included, share a shard and take separate slots.
    """
    grown = [*weights, sum(weights) / len(weights)]
    placed = records.select(
        F.col(key),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard([F.col(key)], weights).alias("shard"),
        rendezvous_shard([F.col(key)], grown).alias("grown_shard"),
    )
    return number_within(placed, "shard", "slot").select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
