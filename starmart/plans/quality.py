"""Integrity and profiling jobs over the star schema.

Parquet tables carry no constraints, so the star's declared keys are
checked by jobs that return the violations as DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.config import checkpointed
from starmart.operators.transforms import left_join
from starmart.plans.star import Star
from starmart.schema import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_ORDER, WAREHOUSE

FACT = "orders_table"
FACT_CODE_COLUMNS = ("card_number", "store_code", "product_code")
DEFAULT_CODE_WIDTH = 50


def _key_counts(star: Star, table: str) -> DataFrame:
    """Rows per primary-key value of one dimension."""
    key = PRIMARY_KEYS[table]
    return star.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def primary_key_violations(star: Star) -> DataFrame:
    """NULL or repeated primary key values of the five dimensions: one row
    per (table, key value) with the number of rows holding it."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        g = _key_counts(star, table).where(F.col(key).isNull() | (F.col("row_count") > 1))
        parts.append(g.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                              F.col(key).cast("string").alias("key_value"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def _fact_keys(star: Star) -> DataFrame:
    """(key_column, key_value) of every non-NULL key of every fact row, the
    five key columns stacked in a single scan."""
    stacked = star.orders_table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key_value"))
        for c, _ in FOREIGN_KEYS])).alias("_k")).select("_k.*")
    return stacked.where(F.col("key_value").isNotNull())


def _fact_key_counts(star: Star) -> DataFrame:
    """Fact rows per key column and non-NULL key value."""
    return (_fact_keys(star).groupBy("key_column", "key_value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def _dimension_keys(star: Star) -> DataFrame:
    """(key_column, key_value) of every row of the five dimensions, named
    by the fact column that refers to it."""
    parts = [star.table(dim).select(F.lit(col).alias("key_column"),
                                    F.col(PRIMARY_KEYS[dim]).alias("key_value"))
             for col, dim in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(star: Star) -> DataFrame:
    """Fact key values with no row in their dimension (NULL keys pass),
    with the number of fact rows holding each."""
    return _fact_key_counts(star).join(_dimension_keys(star), ["key_column", "key_value"],
                                       "left_anti")


def _constraints(spark: SparkSession) -> DataFrame:
    rows = [(f"pk_{key}", table, "p") for table, key in PRIMARY_KEYS.items()]
    rows += [(f"fk_{FACT}_{col}", FACT, "f") for col, _ in FOREIGN_KEYS]
    return spark.createDataFrame(rows, "constraint_name string, table_name string, kind string")


def key_counts(star: Star) -> DataFrame:
    """Rows that hold each key value in its dimension and in the fact table.

    Every table is read once: dimension and fact keys are counted together,
    which settles both kinds of constraint without a join.
    """
    dims = _dimension_keys(star).select("*", F.lit(1).alias("in_dim"), F.lit(0).alias("in_fact"))
    facts = _fact_keys(star).select("*", F.lit(0).alias("in_dim"), F.lit(1).alias("in_fact"))
    return dims.unionByName(facts).groupBy("key_column", "key_value").agg(
        F.sum("in_dim").alias("in_dim"), F.sum("in_fact").alias("in_fact"))


def _violations(in_dim: str, in_fact: str) -> list[Column]:
    """Rows of a key value that violate its primary and its foreign key."""
    repeated = F.col("key_value").isNull() | (F.col(in_dim) > 1)
    return [F.when(repeated, F.col(in_dim)).otherwise(0), F.when(F.col(in_dim) == 0, F.col(in_fact)).otherwise(0)]


def _audit_rows(per_column: DataFrame) -> DataFrame:
    """Audit rows from the violations ``p`` and ``f`` of each key column."""
    primary = {col: f"pk_{PRIMARY_KEYS[dim]}" for col, dim in FOREIGN_KEYS}
    names = F.create_map(*[F.lit(x) for pair in primary.items() for x in pair])
    counts = per_column.select(F.explode(F.array(
        F.struct(names[F.col("key_column")].alias("constraint_name"), F.col("p").alias("v")),
        F.struct(F.concat(F.lit(f"fk_{FACT}_"), "key_column").alias("constraint_name"),
                 F.col("f").alias("v")))).alias("_c")).select("_c.*")
    return (_constraints(per_column.sparkSession).join(counts, "constraint_name", "left")
            .select("constraint_name", "table_name", "kind",
                    F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violation_count"))
            .orderBy(F.col("kind").desc(), "constraint_name"))


def audit_of_counts(counts: DataFrame) -> DataFrame:
    """The constraint audit of the tables that ``counts`` was taken from."""
    p, f = _violations("in_dim", "in_fact")
    return _audit_rows(counts.groupBy("key_column").agg(F.sum(p).alias("p"), F.sum(f).alias("f")))


def audit_after_change(audit: DataFrame, counts: DataFrame, change: DataFrame) -> DataFrame:
    """The audit of tables that changed since ``audit``.

    ``counts`` are the key counts before, in any number of rows per key, and
    ``change`` is what to add to them.  Only keys in ``change`` are looked up.
    """
    touched = change.select(F.col("key_column").alias("_c"), F.col("key_value").alias("_v"))
    same_key = (F.col("key_column") == F.col("_c")) & F.col("key_value").eqNullSafe(F.col("_v"))
    before = counts.join(touched, same_key, "left_semi").select(
        "*", F.col("in_dim").alias("dim_before"), F.col("in_fact").alias("fact_before"))
    now = before.unionByName(change.select("*", F.lit(0).alias("dim_before"), F.lit(0).alias("fact_before")))
    columns = ("in_dim", "in_fact", "dim_before", "fact_before")
    now = now.groupBy("key_column", "key_value").agg(*[F.sum(c).alias(c) for c in columns])
    (p, f), (old_p, old_f) = _violations(*columns[:2]), _violations(*columns[2:])
    changed = _audit_rows(now.groupBy("key_column").agg(F.sum(p - old_p).alias("p"), F.sum(f - old_f).alias("f")))
    return (audit.unionByName(changed).groupBy("constraint_name", "table_name", "kind")
            .agg(F.sum("violation_count").alias("violation_count"))
            .orderBy(F.col("kind").desc(), "constraint_name"))


def constraint_audit(star: Star) -> DataFrame:
    """One row per declared key constraint: name, table, kind ('p' or 'f')
    and the number of violating rows (0 when it holds)."""
    return audit_of_counts(key_counts(star))


def table_row_counts(star: Star) -> DataFrame:
    """Row count of each of the six star tables."""
    parts = [star.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in TABLE_ORDER]
    return reduce(DataFrame.unionByName, parts)


def fit_varchar_widths(star: Star) -> DataFrame:
    """Longest value (in characters) of the fact's three code columns,
    50 when a column has no value; one scan for all three."""
    o = star.orders_table
    agg = o.agg(*[F.max(F.char_length(c)).alias(c) for c in FACT_CODE_COLUMNS])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c), F.lit(DEFAULT_CODE_WIDTH)).cast("int").alias("max_length"))
        for c in FACT_CODE_COLUMNS])).alias("_r")).select("_r.*")


def column_profile(star: Star) -> DataFrame:
    """Every column of the six tables: position, type, declared character
    limit, longest value (text columns) and NULL count.  One aggregation
    per table; the fact's code columns declare their fitted widths, which
    are their longest values from the same aggregation (50 when empty)."""
    parts = []
    for t in TABLE_ORDER:
        specs = WAREHOUSE[t]
        df = star.table(t)
        aggs = []
        for c in specs:
            is_text = isinstance(c.dtype, T.StringType)
            mx = F.max(F.char_length(c.name)) if is_text else F.lit(None)
            aggs += [mx.cast("int").alias(f"m_{c.name}"),
                     F.count(F.when(F.col(c.name).isNull(), 1)).alias(f"n_{c.name}")]
        one = df.agg(*aggs)

        def declared(c) -> F.Column:
            if t == FACT and c.name in FACT_CODE_COLUMNS:
                return F.coalesce(F.col(f"m_{c.name}"), F.lit(DEFAULT_CODE_WIDTH)).cast("int")
            return F.lit(c.max_chars).cast("int")

        rows = F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c.name).alias("column_name"),
                     F.lit(i + 1).alias("position"),
                     F.lit(c.dtype.simpleString()).alias("data_type"),
                     declared(c).alias("declared_length"),
                     F.col(f"m_{c.name}").alias("max_length"),
                     F.col(f"n_{c.name}").cast("bigint").alias("null_count"))
            for i, c in enumerate(specs)]))
        parts.append(one.select(rows.alias("_r")).select("_r.*"))
    return reduce(DataFrame.unionByName, parts)


def repeated_order_rows(star: Star) -> DataFrame:
    """Fact rows occurring more than once with identical values (NULLs
    equal), with the number of copies."""
    cols = [c.name for c in WAREHOUSE[FACT]]
    return (star.orders_table.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_order_rows(star: Star) -> DataFrame:
    """Fact rows naming a key absent from its dimension, with the names of
    the missing key columns (in key order, comma-joined).

    The orphan key values found by :func:`foreign_key_violations` (usually
    few) are computed once and checkpointed; the fact is then scanned once
    and looked up against them for each of the five keys.
    """
    orphans = checkpointed(foreign_key_violations(star).select("key_column", "key_value"))
    out = star.orders_table
    flags = []
    for col, _ in FOREIGN_KEYS:
        miss = (orphans.where(F.col("key_column") == col)
                .select(F.col("key_value").alias(col), F.lit(col).alias(f"_m_{col}")))
        out = left_join(out, miss, col)
        flags.append(f"_m_{col}")
    cols = [c.name for c in WAREHOUSE[FACT]]
    return (out.select(*cols, F.concat_ws(",", *flags).alias("missing_keys"))
            .where(F.col("missing_keys") != ""))


# -- reference SQL (DuckDB) over the star tables -----------------------------

_PK_PARTS = [(t, k) for t, k in PRIMARY_KEYS.items()]

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, {k}::VARCHAR AS key_value, "
    f"count(*)::BIGINT AS row_count FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in _PK_PARTS)

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS key_column, o.{c} AS key_value, count(*)::BIGINT AS row_count "
    f"FROM orders_table o WHERE o.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {d} x WHERE x.{PRIMARY_KEYS[d]} = o.{c}) GROUP BY o.{c}"
    for c, d in FOREIGN_KEYS)

CONSTRAINT_AUDIT_SQL = f"""
WITH pk AS ({PRIMARY_KEY_VIOLATIONS_SQL}), fk AS ({FOREIGN_KEY_VIOLATIONS_SQL}),
names AS (
  {" UNION ALL ".join(f"SELECT 'pk_{k}' AS constraint_name, '{t}' AS table_name, 'p' AS kind, '{k}' AS col" for t, k in _PK_PARTS)}
  UNION ALL
  {" UNION ALL ".join(f"SELECT 'fk_orders_table_{c}', 'orders_table', 'f', '{c}'" for c, _ in FOREIGN_KEYS)})
SELECT n.constraint_name, n.table_name, n.kind,
       coalesce(CASE WHEN n.kind = 'p'
                     THEN (SELECT sum(row_count) FROM pk WHERE pk.table_name = n.table_name)
                     ELSE (SELECT sum(row_count) FROM fk WHERE fk.key_column = n.col) END, 0)::BIGINT
       AS violation_count
FROM names n
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in TABLE_ORDER)

FIT_VARCHAR_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, coalesce(max(length({c})), 50)::INT AS max_length FROM orders_table"
    for c in FACT_CODE_COLUMNS)

REPEATED_ORDER_ROWS_SQL = """
SELECT date_uuid, user_uuid, card_number, store_code, product_code, product_quantity,
       count(*)::BIGINT AS copies FROM orders_table GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_ORDER_ROWS_SQL = "SELECT * FROM (SELECT o.*, concat_ws(',', " + ", ".join(
    f"CASE WHEN o.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{PRIMARY_KEYS[d]} = o.{c}) "
    f"THEN '{c}' END" for c, d in FOREIGN_KEYS) + ") AS missing_keys FROM orders_table o) WHERE missing_keys <> ''"


def _profile_sql_part(table: str) -> str:
    rows = []
    for i, c in enumerate(WAREHOUSE[table]):
        is_text = isinstance(c.dtype, T.StringType)
        mx = f"max(length({c.name}))::INT" if is_text else "NULL::INT"
        if table == FACT and c.name in FACT_CODE_COLUMNS:
            declared = f"coalesce(max(length({c.name})), {DEFAULT_CODE_WIDTH})::INT"
        else:
            declared = f"{c.max_chars if c.max_chars is not None else 'NULL'}::INT"
        rows.append(f"SELECT '{table}' AS table_name, '{c.name}' AS column_name, {i + 1} AS position, "
                    f"'{c.dtype.simpleString()}' AS data_type, {declared} AS declared_length, "
                    f"{mx} AS max_length, count(*) FILTER (WHERE {c.name} IS NULL)::BIGINT AS null_count "
                    f"FROM {table}")
    return "\nUNION ALL\n".join(rows)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql_part(t) for t in TABLE_ORDER)
