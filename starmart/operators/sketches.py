"""Summaries of where most of a measure lies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float) -> DataFrame:
    """Keys whose summed ``weight`` is at least ``min_share`` of the total.

    Sums are taken before the shuffle and are exact.  Rows without a key or
    weight don't count.  Returns (key, est_units).
    """
    sums = (df.where(F.col(key).isNotNull() & F.col(weight).isNotNull())
            .groupBy(key).agg(F.sum(weight).cast("bigint").alias("est_units")))
    total = sums.agg(F.sum("est_units").alias("_total"))
    return (sums.join(F.broadcast(total), F.col("est_units") >= F.col("_total") * F.lit(min_share))
            .select(key, "est_units"))
