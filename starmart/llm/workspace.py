"""Shared scratch tables and joins that stay even when one key is very common."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys with at least this share of all rows count as hot, so there are at most 1,000.
HOT_SHARE = 0.001
SALTS = 32
#: Lets Spark remove the shuffle files of a query when it ends, not when the driver's garbage is collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder ``spark.checkpoint.dir``; a local session without one gets its own."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="starmart-")
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    return f"{scratch_root(spark)}/starmart-llm/{label}-{uuid.uuid4().hex}"


@cache
def _package_file(application: str) -> str:
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    name = os.path.join(tempfile.mkdtemp(prefix="starmart-"), "starmart")
    return shutil.make_archive(name, "zip", os.path.dirname(package), os.path.basename(package))


def for_python(df: DataFrame) -> DataFrame:
    """``df``, after giving its executors this package, for Python functions to
    import where it isn't installed."""
    context = df.sparkSession.sparkContext
    file = _package_file(context.applicationId)
    if os.path.basename(file) not in context._python_includes:
        context.addPyFile(file)
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Every later use sees the same rows, whichever executors are lost meanwhile.
    What was shuffled for them is no longer needed then, and Spark removes it.
    """
    folder, conf = new_folder(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is found in that of ``ids``, without moving any other row.

    For numbers from ``monotonically_increasing_id``, which lie close together: the
    ids are broadcast as bitmaps, with about one bit for each row that was numbered.
    """
    bits = ids.groupBy(F.bitmap_bucket_number(column).alias("_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("_bits"))
    at = F.bitmap_bit_position(column)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(column) == F.col("_range")) & (
        F.getbit(byte, (at % 8).cast("int")) == 1), "left_semi")


def join_counted(rows: DataFrame, keyed: DataFrame, on: list[str], spread_by: str,
                 how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``keyed``, which has one row per key and the key's count ``n``.

    Hot keys are dealt over several tasks: their few names are broadcast, their
    rows get a salt from ``spread_by``, and their row in ``keyed`` is repeated
    for each salt.  ``keyed`` should be a stored table, as it is read three times.
    The column ``n`` is kept; null keys match nothing.
    """
    total = keyed.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") >= F.lit(max(2.0, total * HOT_SHARE))
    names = keyed.where(hot).select(*on, F.lit(True).alias("_hot"))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(SALTS))).otherwise(F.lit(0).cast("long"))
    left = rows.join(F.broadcast(names), on, "left").withColumn("_salt", salt).drop("_hot")
    every = F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))
    right = keyed.withColumn("_salt", F.explode(F.when(hot, every).otherwise(F.array(F.lit(0).cast("long")))))
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def join_salted(rows: DataFrame, keyed: DataFrame, on: list[str], spread_by: str,
                how: str = "inner", salts: int = 8) -> DataFrame:
    """Join with a much smaller ``keyed``, repeating it ``salts`` times so that
    the rows of any one key are dealt over as many tasks."""
    left = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
    right = keyed.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return left.join(right, [*on, "_salt"], how).drop("_salt")
