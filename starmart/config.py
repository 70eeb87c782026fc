"""Where jobs that write keep their output.

The warehouse root is a shared folder every executor can reach.  It is
``spark.starmart.warehouse.dir`` when set, otherwise a ``starmart``
folder under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.starmart.warehouse.dir"


def warehouse_root(spark: SparkSession, override: str | None = None) -> str:
    if override:
        return override.rstrip("/")
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/starmart"
    raise RuntimeError(
        f"no shared output folder: set {WAREHOUSE_CONF} or spark.checkpoint.dir")


def checkpointed(df):
    """Materialise ``df`` in the cluster's checkpoint folder and cut its
    lineage, so several consumers read it instead of recomputing it.

    The folder is the session's ``spark.checkpoint.dir``; it is handed to
    the Spark context only when the context has none yet.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
