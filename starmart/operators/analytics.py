"""Analytic operators: revenue, shares, ordering, top-k and the global
"previous event" ordering that a plain unpartitioned window cannot scale to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpointed

MONEY = "decimal(38,2)"


def line_revenue(quantity: str | Column = "product_quantity",
                 price: str | Column = "price_gbp") -> Column:
    """Exact revenue of one order line: quantity times unit price."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(10,0)") * p).cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Decimal sum widened to decimal(38,2)."""
    return F.sum(c).cast(MONEY)


def with_grand_total(groups: DataFrame, value: str, total_name: str = "_total") -> DataFrame:
    """Attach the sum of ``value`` over all rows of an aggregated frame.

    The total is a one-row global aggregate joined back on a constant key,
    so the join is a broadcast of exactly one row; the group rows are never
    gathered into a single task.
    """
    total = groups.agg(F.sum(value).alias(total_name)).withColumn("_one", F.lit(1))
    return (groups.withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one").drop("_one"))


def exact_ratio(x: Column, y: Column, scale: int = 2) -> Column:
    """x / y rounded half away from zero to ``scale`` places, exactly.

    A decimal division keeps only a few places and rounds them, so
    rounding its result again can move a value across a .005 boundary.
    Here both operands (at most two decimal places) become integers and
    the rounding is done with integer division.  NULL when y is 0 or NULL.
    """
    k = 10 ** scale
    xi = (x * 100).cast("decimal(38,0)")
    yi = (y * 100).cast("decimal(38,0)")
    num = F.abs(xi) * F.lit(2 * k) + F.abs(yi)
    den = F.abs(yi) * F.lit(2)
    q = F.call_function("div", num, den).cast("decimal(38,0)")
    negative = (xi < 0) != (yi < 0)
    signed = F.when(negative & (xi != 0), -q).otherwise(q)
    return F.when(yi != 0, (signed / F.lit(k)).cast(MONEY))


def share_of_total(groups: DataFrame, value: str, out: str, scale: int = 2) -> DataFrame:
    """Percentage of each group's ``value`` in the grand total, rounded half
    away from zero; NULL when the total is 0 or NULL.  Computed before any
    limit, so the kept groups may sum to less than 100."""
    t = with_grand_total(groups, value)
    pct = exact_ratio(F.col(value) * F.lit(100), F.col("_total"), scale)
    return t.withColumn(out, pct).drop("_total")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows in a total order (planned as a take-ordered)."""
    return df.orderBy(*order).limit(k)


def previous_instant(instants: DataFrame, ts: str = "ts", out: str = "prev_ts") -> DataFrame:
    """For a frame with one row per distinct instant, add the largest
    instant strictly before each one (NULL for the earliest).

    A single global window would send every row to one task.  Instead the
    instants are bucketed by calendar day, ``lag`` runs inside each day,
    and each day's first instant takes the latest instant of the nearest
    earlier day from a small per-day table.  A day holds at most 86,400
    distinct whole-second instants, so no bucket can grow with the data.
    """
    day = "_day"
    x = instants.withColumn(day, F.to_date(F.col(ts)))
    inner = x.withColumn(out, F.lag(ts).over(Window.partitionBy(day).orderBy(ts)))
    carry = (
        x.groupBy(day).agg(F.max(ts).alias("_day_max"))
        .withColumn("_carry", F.lag("_day_max").over(Window.orderBy(day)))
        .select(day, "_carry")
    )
    return (inner.join(carry, day)
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
            .drop(day, "_carry"))


# -- generic building blocks -------------------------------------------------

def star_join(fact: DataFrame, *dims: tuple[DataFrame, str]) -> DataFrame:
    """Inner equi-join of a fact with dimensions on their key columns.

    A fact row appears once per matching dimension row and NULL keys match
    nothing.  Catalyst picks the strategy: a size-checked broadcast for
    small dimensions, a shuffle join (with adaptive skew splitting) for
    large ones.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def filtered_join(fact: DataFrame, dim: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Inner join with a constant predicate on the dimension, applied to the
    dimension before the join (so it reaches the dimension's scan)."""
    return fact.join(dim.where(predicate), key, "inner")


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str | Column], value: str | Column,
           name: str) -> DataFrame:
    """Sum of ``value`` per key (NULLs skipped; NULL when all are NULL)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def measures_by_expression(df: DataFrame, key: Column, key_name: str, count_name: str,
                           value: str | Column, sum_name: str) -> DataFrame:
    """Row count and sum in one pass, grouped by a computed key."""
    return df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name),
                                               F.sum(value).alias(sum_name))


def mean_interval_by(df: DataFrame, key: str | Column, start: str, end: str,
                     name: str = "mean_interval") -> DataFrame:
    """Mean of ``end - start`` per key as a day-time interval (NULLs skipped)."""
    gap = F.col(end) - F.col(start)
    return df.groupBy(key).agg(F.avg(gap).alias(name))


def max_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Longest value (in characters) of each column, all in one scan; NULL
    for a column without values."""
    return df.agg(*[F.max(F.char_length(c)).alias(c) for c in columns])


def sort_by(df: DataFrame, measure: str, descending: bool = True,
            keys: Sequence[str] = ()) -> DataFrame:
    """Total order on a measure with NULL placed as the largest value (first
    when descending, last when ascending), ties broken on ``keys``
    ascending with NULL last."""
    m = F.desc_nulls_first(measure) if descending else F.asc_nulls_last(measure)
    return df.orderBy(m, *[F.asc_nulls_last(k) for k in keys])


def running_max_before(df: DataFrame, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add the largest ``value`` of all rows before each one in ``order`` (NULL
    for the first).

    The rows are dealt into ranges of the order and stored, so that a range
    keeps its rows.  A window runs within each range, and the maximum of the
    earlier ranges, one row per range, is joined on.
    """
    ranged = checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = (Window.partitionBy("_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = (ranged.groupBy("_range").agg(F.max(value).alias("_max"))
             .select("_range", F.max("_max").over(earlier).alias("_carry")))
    return (ranged.withColumn(out, F.max(value).over(before)).join(carry, "_range")
            .withColumn(out, F.greatest(out, "_carry")).drop("_range", "_carry"))
