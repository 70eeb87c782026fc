"""Row and column transforms used by the cleaning jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop named columns; a name the frame lacks is an error (Spark itself
    would silently ignore it)."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; unknown names are an error."""
    missing = [n for n in mapping if n not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "smallint": T.ShortType(), "double": T.DoubleType(), "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def cast_columns(df: DataFrame, to_type: str, columns: Sequence[str]) -> DataFrame:
    """Cast several columns to one type.  Under ANSI mode a value that does
    not fit fails the job; an unknown type name is rejected up front."""
    if to_type not in _TYPES and not to_type.startswith("decimal("):
        raise ValueError(f"unknown type {to_type!r}")
    return df.withColumns({c: F.col(c).cast(to_type) for c in columns})


def keep_allowed(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``allowed`` (NULL dropped)."""
    return df.where(F.col(column).isin(list(allowed)))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any (or any listed) column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def dedupe_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in all (or the listed) columns.

    Planned as a partial aggregation, so a large group of copies is
    collapsed on the map side before the shuffle.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def remap_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values from a lookup; other values pass through."""
    return df.replace(dict(mapping), subset=[column])


def null_where(df: DataFrame, column: str, predicate: Column) -> DataFrame:
    """Blank one column on the rows where ``predicate`` is true."""
    return df.withColumn(column, F.when(~F.coalesce(predicate, F.lit(False)), F.col(column)))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames matching columns by name; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def first_failing(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check (in the given order) whose condition is true;
    NULL when none fails.  Used to give each rejected row its reason."""
    if not checks:
        return F.lit(None).cast("string")
    return F.coalesce(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    )


def left_join(left: DataFrame, right: DataFrame, key: str, parts: int = 64) -> DataFrame:
    """Left join on ``key`` that deals rows with a NULL key over ``parts``
    tasks.  They match nothing, but would all be shuffled to one task."""
    others = [c for c in left.columns if c != key]
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*others), F.lit(parts)) + 1)
    left = left.withColumn("_spread", F.coalesce(spread, F.lit(0).cast("long")))
    right = right.withColumn("_spread", F.when(F.col(key).isNotNull(), F.lit(0).cast("long")))
    return left.join(right, [key, "_spread"], "left").drop("_spread")


def join_spread(rows: DataFrame, keyed: DataFrame, on: Sequence[str], spread_by: str,
                how: str = "inner", parts: int = 8) -> DataFrame:
    """Join with a much smaller ``keyed``, repeating it ``parts`` times so that
    the rows of any one key are dealt over as many tasks."""
    left = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)))
    every = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    return left.join(keyed.withColumn("_part", F.explode(every)), [*on, "_part"], how).drop("_part")
