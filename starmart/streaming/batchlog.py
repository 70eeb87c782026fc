"""Exactly-once table snapshots written from ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure.  Each batch
writes its output into a fresh attempt folder and then a commit record;
a batch that already has a commit record is skipped, and readers only
see committed attempts.  Nothing is overwritten or deleted, so a
half-written attempt is simply ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "batch_id bigint, name string, path string"


@dataclass
class BatchLog:
    spark: SparkSession
    root: str

    def _commits(self, batch_id: int | None = None) -> DataFrame:
        """The records of one batch, or of all."""
        which = "*" if batch_id is None else f"batch={batch_id}-*"
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/{which}")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def is_committed(self, batch_id: int) -> bool:
        return bool(self._commits(batch_id).take(1))

    def write(self, batch_id: int, name: str, df: DataFrame) -> str:
        path = f"{self.root}/{name}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return path

    def commit(self, batch_id: int, paths: dict[str, str]) -> None:
        rows = [(batch_id, n, p) for n, p in paths.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.json(
            f"{self.root}/_commits/batch={batch_id}-{uuid.uuid4().hex[:8]}")

    def _last(self, commits: DataFrame, name: str, schema) -> DataFrame | None:
        last = (commits.where(F.col("name") == name)
                .orderBy(F.desc("batch_id"), F.desc("path")).take(1))
        return self.spark.read.schema(schema).parquet(last[0].path) if last else None

    def latest(self, name: str, schema) -> DataFrame:
        """The most recently committed snapshot written under ``name``."""
        found = self._last(self._commits(), name, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def before(self, batch_id: int, name: str, schema) -> DataFrame:
        """The snapshot that ``batch_id`` builds on.  Batches are numbered
        without gaps, so only the record of the one before is read."""
        found = self._last(self._commits(batch_id - 1), name, schema) if batch_id else None
        return self.latest(name, schema) if found is None else found
