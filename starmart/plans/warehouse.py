"""Versioned, restartable warehouse builds.

A build (a *run*) loads the six raw sources into the star schema, writes
each table once as a new attempt folder, audits the keys of what it wrote
and publishes the run only if every constraint holds.  Readers always see
the last published run; a failed audit leaves the previous one current.

Layout under the warehouse root::

    runs/<run>/run/                      run record (source, fingerprints)
    runs/<run>/tables/<table>/attempt=<a>/_outcome=kept|rejected/
    runs/<run>/tables/key_counts/attempt=<a>/    rows per key value, for the audit
    runs/<run>/tables/store_calls/attempt=<a>/   the API call that counts per store
    runs/<run>/commits/<table>-<a>/      commit record of a finished write
    runs/<run>/audit/attempt=<a>/        constraint audit of the run
    published/<time>-<run>/              publication record
    loaded/<table>/<load>/               record of a table loaded on its own

Each table write is one Spark job that stores the conformed rows and the
quarantined rejects together (partitioned by outcome) and counts rows in,
rejected and written with observed metrics, so nothing is read twice.  A
write is complete only once its commit record exists; a restarted run
rewrites only tables without one, into a fresh attempt folder, so no
table ever mixes rows of two attempts and nothing is deleted.

A refresh is a run on top of another version.  It loads one delivery of new
raw rows and refers to the files of the earlier version for all others, so
its cost follows the delivery and not the warehouse.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

import starmart
from starmart.config import warehouse_root
from starmart.plans import quality
from starmart.plans.loads import LOADERS, RAW_ROW, RAW_USER, REASON
from starmart.plans.star import Star
from starmart.schema import SOURCE_OF, TABLE_ORDER, WAREHOUSE
from starmart.sources.raw import raw_path, read_raw
from starmart.sources.store_api import latest_store_calls

OUTCOME = "_outcome"
KEPT, REJECTED = "kept", "rejected"

RUN_SCHEMA = "run_id string, source_dir string, source_fingerprint string, " \
             "code_fingerprint string, started_at string, base_run string"
# ``earlier`` lists the folders, below the root, whose rows belong to the table
# too, and ``rows_total`` counts all of them; ``digest`` tells the raw rows.
COMMIT_SCHEMA = "table_name string, source_table string, attempt string, " \
                "rows_in bigint, rows_rejected bigint, rows_written bigint, widths string, " \
                "digest string, earlier string, rows_total bigint"
KEY_COUNTS, STORE_CALLS = "key_counts", "store_calls"
KEY_COUNTS_SCHEMA = "key_column string, key_value string, in_dim bigint, in_fact bigint"
REFRESH_SCHEMA = "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint"
PUBLISH_SCHEMA = "run_id string, published_at string"
AUDIT_SCHEMA = "constraint_name string, table_name string, kind string, violation_count bigint"


def _staged_schema(table: str) -> T.StructType:
    fields = [T.StructField(c.name, c.dtype) for c in WAREHOUSE[table]]
    fields += [T.StructField(REASON, T.StringType()), T.StructField(RAW_ROW, T.StringType()),
               T.StructField(OUTCOME, T.StringType())]
    if table == "dim_users":
        fields.append(T.StructField(RAW_USER, T.StringType()))
    return T.StructType(fields)


def _row_digest(columns: list[str]):
    """Adds up a hash of every row: equal for equal rows in any order."""
    return F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(20,0)")), F.lit(0)).cast("string")


def _most(*widths: int | None) -> int | None:
    return max((w for w in widths if w is not None), default=None)


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def code_fingerprint() -> str:
    """Hash of this library's source, so a run is only resumed by the code
    that started it."""
    h = hashlib.sha1()
    base = os.path.dirname(starmart.__file__)
    for dirpath, _, files in sorted(os.walk(base)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(f.encode() + fh.read())
    return h.hexdigest()[:16]


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Hash of the raw files' paths, sizes and modification times (file
    metadata only; no content is read), combined by Spark in any order."""
    paths = [raw_path(source_dir, SOURCE_OF[t]) for t in TABLE_ORDER]
    files = spark.read.format("binaryFile").load(paths).select(
        F.xxhash64("path", "length", "modificationTime").alias("h"))
    r = files.agg(F.count("h").alias("n"), F.bit_xor("h").alias("x"), F.sum(F.col("h") % 2 ** 40).alias("s")).first()
    return hashlib.sha1(f"{r.n}|{r.x}|{r.s}".encode()).hexdigest()[:16]


def _declared_widths(commit: dict) -> dict[str, int]:
    """Fitted widths of the fact's code columns; a column without values has the default."""
    return {c: quality.DEFAULT_CODE_WIDTH if w is None else w for c, w in json.loads(commit["widths"] or "{}").items()}


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        return cls(spark, warehouse_root(spark, root))

    # -- small records, written and read with Spark ---------------------------

    def _write_record(self, path: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").json(path)

    def _read_records(self, pattern: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).json(pattern)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def runs(self) -> DataFrame:
        return self._read_records(f"{self.root}/runs/*/run", RUN_SCHEMA)

    def commits(self, run_id: str) -> dict[str, dict]:
        rows = self._read_records(f"{self._run_dir(run_id)}/commits/*", COMMIT_SCHEMA).collect()
        return {r.table_name: r.asDict() for r in rows}

    def audit(self, run_id: str) -> DataFrame | None:
        """The run's audit, from the first attempt that was written whole."""
        try:
            rows = self.spark.read.schema(f"{AUDIT_SCHEMA}, attempt string").parquet(
                f"{self._run_dir(run_id)}/audit")
        except AnalysisException:
            return None
        first = rows.agg(F.min("attempt")).first()[0]
        return rows.where(F.col("attempt") == first).drop("attempt") if first else None

    def publish_if_clean(self, run_id: str, audit: DataFrame) -> None:
        """Publish the run once, if no constraint is violated."""
        if audit.where(F.col("violation_count") != 0).take(1):
            return
        if not self.published().where(F.col("run_id") == run_id).take(1):
            self._write_record(f"{self.root}/published/{_now()}-{run_id}",
                               [(run_id, _now())], PUBLISH_SCHEMA)

    def published(self) -> DataFrame:
        return self._read_records(f"{self.root}/published/*", PUBLISH_SCHEMA)

    def current_run(self, source_dir: str | None = None) -> str | None:
        """The last published run (of the given sources, if named), or None."""
        published = self.published()
        if source_dir is not None:
            own = self.runs().where(F.col("source_dir") == source_dir)
            published = published.join(own.select("run_id"), "run_id", "left_semi")
        last = published.orderBy(F.desc("published_at")).take(1)
        return last[0].run_id if last else None

    # -- reading a run's tables -------------------------------------------------

    def _folders(self, run_id: str, commit: dict, own_only: bool = False) -> list[str]:
        """The folders below the root that hold a table's rows."""
        own = f"runs/{run_id}/tables/{commit['table_name']}/attempt={commit['attempt']}"
        return [own] if own_only else [own, *json.loads(commit["earlier"] or "[]")]

    def _staged(self, run_id: str, commit: dict, own_only: bool = False) -> DataFrame:
        read = self.spark.read.schema(_staged_schema(commit["table_name"]))
        return reduce(DataFrame.unionByName, [read.parquet(f"{self.root}/{f}") for f in self._folders(run_id, commit, own_only)])

    def table(self, run_id: str, table: str, commit: dict | None = None, own_only: bool = False) -> DataFrame:
        """One table of a run, or only the rows that this run wrote.  The
        fact's code columns declare their fitted widths as
        ``declared_length`` in the column's metadata."""
        commit = commit or self.commits(run_id)[table]
        widths = _declared_widths(commit) if table == quality.FACT else {}
        cols = [F.col(c.name).alias(c.name, metadata={"declared_length": widths[c.name]})
                if c.name in widths else F.col(c.name) for c in WAREHOUSE[table]]
        return self._staged(run_id, commit, own_only).where(F.col(OUTCOME) == KEPT).select(*cols)

    def rejects(self, run_id: str) -> DataFrame:
        parts = []
        commits = self.commits(run_id)
        for table in TABLE_ORDER:
            s = self._staged(run_id, commits[table]).where(F.col(OUTCOME) == REJECTED)
            parts.append(s.select(F.lit(table).alias("table_name"),
                                  F.lit(SOURCE_OF[table]).alias("source_table"),
                                  F.col(REASON).alias("reason"), F.col(RAW_ROW).alias("raw_row")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def star(self, run_id: str | None = None) -> Star:
        """The star of a run (default: the current published run)."""
        run_id = run_id or self.current_run()
        if run_id is None:
            raise RuntimeError("no published warehouse version")
        return self.star_of_run(run_id)

    def cleaning_yield(self, run_id: str) -> DataFrame:
        commits = self.commits(run_id)
        rows = [(t, *[commits[t][k] for k in ("source_table", "rows_in", "rows_rejected", "rows_written")])
                for t in TABLE_ORDER]
        return self.spark.createDataFrame(
            rows, "table_name string, source_table string, rows_in bigint, "
                  "rows_rejected bigint, rows_written bigint")

    def declared_widths(self, run_id: str) -> dict[str, int]:
        """Fitted widths of the fact's code columns, recorded at its write."""
        return _declared_widths(self.commits(run_id)[quality.FACT])

    # -- building ---------------------------------------------------------------

    def start_run(self, source_dir: str, base_run: str | None = None) -> str:
        run_id = f"{_now()}-{uuid.uuid4().hex[:8]}"
        self._write_record(
            f"{self._run_dir(run_id)}/run",
            [(run_id, source_dir, source_fingerprint(self.spark, source_dir),
              code_fingerprint(), _now(), base_run)], RUN_SCHEMA)
        return run_id

    def _write_part(self, run_id: str, table: str, attempt: str, rows: DataFrame) -> str:
        folder = f"runs/{run_id}/tables/{table}/attempt={attempt}"
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def _commit(self, run_id: str, **record) -> dict:
        names = T.StructType.fromDDL(COMMIT_SCHEMA).names
        record = {c: record.get(c) for c in names}
        self._write_record(f"{self._run_dir(run_id)}/commits/{record['table_name']}-{record['attempt']}",
                           [tuple(record.values())], COMMIT_SCHEMA)
        return record

    def _with_earlier_calls(self, run_id: str, attempt: str, calls: DataFrame, base_run: str | None) -> DataFrame:
        """The API call that counts for each store, over all deliveries.  It is
        stored, as the next delivery may hold a later call or an earlier one."""
        if base_run:
            base = self.commits(base_run)["dim_store_details"]["attempt"]
            calls = calls.unionByName(self.spark.read.schema(calls.schema).parquet(
                f"{self._run_dir(base_run)}/tables/{STORE_CALLS}/attempt={base}"))
        folder = self._write_part(run_id, STORE_CALLS, attempt, latest_store_calls(calls))
        return self.spark.read.schema(calls.schema).parquet(f"{self.root}/{folder}")

    def write_table(self, run_id: str, source_dir: str, table: str, base_run: str | None = None) -> dict:
        """Load one table into a fresh attempt folder and commit it.

        On top of ``base_run`` the table keeps that version's rows and gets
        those of ``source_dir``; user rows it already has aren't added again.
        Stores are few, and a later call may change any, so they are written anew.
        """
        attempt = uuid.uuid4().hex[:12]
        base = self.commits(base_run)[table] if base_run else None
        seen = Observation(f"in_{table}_{attempt}")
        done = Observation(f"out_{table}_{attempt}")
        raw = read_raw(self.spark, source_dir, SOURCE_OF[table])
        raw = raw.observe(seen, F.count(F.lit(1)).alias("rows_in"), _row_digest(raw.columns).alias("digest"))
        if table == "dim_store_details":
            raw, base = self._with_earlier_calls(run_id, attempt, raw, base_run), None
        staged = LOADERS[table](raw).staged
        if base and table == "dim_users":
            same = [RAW_USER, *[c.name for c in WAREHOUSE[table] if c.name != "user_uuid"]]
            staged = staged.join(self._staged(base_run, base).select(same), same, "left_anti")
        metrics = [F.count(F.when(F.col(REASON).isNull(), 1)).alias("rows_written"),
                   F.count(F.when(F.col(REASON).isNotNull(), 1)).alias("rows_rejected")]
        if table == quality.FACT:
            metrics += [F.max(F.when(F.col(REASON).isNull(), F.char_length(c))).alias(f"w_{c}")
                        for c in quality.FACT_CODE_COLUMNS]
        staged = staged.observe(done, *metrics)
        out = staged.withColumn(OUTCOME, F.when(F.col(REASON).isNull(), F.lit(KEPT))
                                .otherwise(F.lit(REJECTED)))
        path = f"{self._run_dir(run_id)}/tables/{table}/attempt={attempt}"
        out.write.partitionBy(OUTCOME).parquet(path)
        m = done.get
        widths = None
        if table == quality.FACT:
            known = json.loads(base["widths"]) if base else {}
            widths = json.dumps({c: _most(m.get(f"w_{c}"), known.get(c)) for c in quality.FACT_CODE_COLUMNS})
        return self._commit(
            run_id, table_name=table, source_table=SOURCE_OF[table], attempt=attempt,
            rows_in=int(seen.get["rows_in"]), rows_rejected=int(m["rows_rejected"]),
            rows_written=int(m["rows_written"]), widths=widths, digest=seen.get["digest"],
            earlier=json.dumps(self._folders(base_run, base)) if base else None,
            rows_total=int(m["rows_written"]) + (base["rows_total"] if base else 0))

    def replace_table(self, source_dir: str, table: str) -> DataFrame:
        """Load one table on its own, with its rejects, and make it the current
        load of that table.  The record written last switches readers over, so
        they see either the old rows or the new ones."""
        load_id = f"{_now()}-{table}-{uuid.uuid4().hex[:8]}"
        self.write_table(load_id, source_dir, table)
        self._write_record(f"{self.root}/loaded/{table}/{load_id}", [(load_id, _now())], PUBLISH_SCHEMA)
        return self.table(load_id, table)

    def loaded_table(self, table: str) -> DataFrame:
        """The rows of the table's current load."""
        last = (self._read_records(f"{self.root}/loaded/{table}/*", PUBLISH_SCHEMA)
                .orderBy(F.desc("published_at")).take(1))
        if not last:
            raise RuntimeError(f"{table} has not been loaded")
        return self.table(last[0].run_id, table)

    def write_missing_tables(self, run_id: str, source_dir: str, base_run: str | None = None) -> None:
        """Write every table that the run has not committed.  The loads are
        independent, so they run as concurrent Spark jobs and small tables do
        not wait behind the fact table."""
        done = self.commits(run_id)
        todo = [t for t in TABLE_ORDER if t not in done]
        with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
            for f in [pool.submit(self.write_table, run_id, source_dir, t, base_run) for t in todo]:
                f.result()

    def _key_counts(self, folders: list[str]) -> DataFrame:
        read = self.spark.read.schema(KEY_COUNTS_SCHEMA)
        return reduce(DataFrame.unionByName, [read.parquet(f"{self.root}/{f}") for f in folders])

    def audited(self, run_id: str, base_run: str | None = None) -> DataFrame:
        """Audit the run's tables.  Its key counts are stored; on top of another
        version these are only the changes, and the audit is that version's,
        corrected where a changed key broke a constraint or mended it."""
        commits = self.commits(run_id)
        counts = commits.get(KEY_COUNTS)
        if counts is None:
            own = {t: self.table(run_id, t, commits[t], own_only=True) for t in TABLE_ORDER}
            rows, earlier = quality.key_counts(Star.from_tables(own)), []
            if base_run:
                base = self.commits(base_run)
                earlier = self._folders(base_run, base[KEY_COUNTS])
                gone = self.table(base_run, "dim_store_details").groupBy(F.col("store_code").alias("key_value")).agg(
                    (-F.count(F.lit(1))).alias("in_dim"))
                rows = (rows.unionByName(gone.select(F.lit("store_code").alias("key_column"), "*", F.lit(0).alias("in_fact")))
                        .groupBy("key_column", "key_value").agg(F.sum("in_dim").alias("in_dim"), F.sum("in_fact").alias("in_fact"))
                        .where("in_dim <> 0 or in_fact <> 0"))
            attempt = uuid.uuid4().hex[:12]
            self._write_part(run_id, KEY_COUNTS, attempt, rows)
            counts = self._commit(run_id, table_name=KEY_COUNTS, attempt=attempt, earlier=json.dumps(earlier))
        own, *earlier = self._folders(run_id, counts)
        if base_run:
            return quality.audit_after_change(self.audit(base_run), self._key_counts(earlier), self._key_counts([own]))
        return quality.audit_of_counts(self._key_counts([own]))

    def finish_run(self, run_id: str, source_dir: str, base_run: str | None = None) -> DataFrame:
        """Write every table the run has not committed, audit, and publish
        when the audit is clean.  Returns the run's audit."""
        existing = self.audit(run_id)
        if existing is not None:
            self.publish_if_clean(run_id, existing)
            return existing
        self.write_missing_tables(run_id, source_dir, base_run)
        audit = self.audited(run_id, base_run)
        audit.coalesce(1).write.parquet(f"{self._run_dir(run_id)}/audit/attempt=a{uuid.uuid4().hex[:12]}")
        written = self.audit(run_id)
        self.publish_if_clean(run_id, written)
        return written

    def star_of_run(self, run_id: str) -> Star:
        commits = self.commits(run_id)
        return Star.from_tables({t: self.table(run_id, t, commits[t]) for t in TABLE_ORDER})

    def latest_version(self) -> str | None:
        """The latest run whose tables are all written and audited, published or not."""
        runs = self.runs().orderBy(F.desc("started_at"), F.desc("run_id")).select("run_id").collect()
        return next((r.run_id for r in runs if self.audit(r.run_id) is not None), None)

    def holds_delivery(self, run_id: str, source_dir: str) -> bool:
        """Whether the version was built from these very raw rows, now or in a
        version that it goes back to.  Folder and file names don't matter."""
        digests = {}
        for table in TABLE_ORDER:
            raw = read_raw(self.spark, source_dir, SOURCE_OF[table])
            digests[table] = tuple(raw.agg(F.count(F.lit(1)), _row_digest(raw.columns)).first())
        base_of = {r.run_id: r.base_run for r in self.runs().collect()}
        while run_id:
            commits = self.commits(run_id)
            if all((commits[t]["rows_in"], commits[t]["digest"]) == digests[t] for t in TABLE_ORDER):
                return True
            run_id = base_of[run_id]
        return False

    def unfinished_or_latest(self, source_dir: str, base_run: str | None = None) -> tuple[str | None, bool]:
        """The latest run of this source by this code: (run_id, finished)."""
        fp = source_fingerprint(self.spark, source_dir)
        runs = (self.runs().where((F.col("source_dir") == source_dir)
                                  & F.col("base_run").eqNullSafe(F.lit(base_run))
                                  & (F.col("source_fingerprint") == fp)
                                  & (F.col("code_fingerprint") == code_fingerprint()))
                .orderBy(F.desc("started_at"), F.desc("run_id")).take(1))
        if not runs:
            return None, False
        run_id = runs[0].run_id
        return run_id, self.audit(run_id) is not None


def build_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh into a new version; returns its constraint audit."""
    wh = Warehouse.at(spark, root)
    run_id = wh.start_run(source_dir)
    return wh.finish_run(run_id, source_dir)


def resume_warehouse_build(spark: SparkSession, source_dir: str,
                           root: str | None = None) -> DataFrame:
    """Finish the latest stopped build of these sources (writing only the
    tables it had not committed), or return the audit of the latest
    finished one unchanged; start a build if there is none."""
    wh = Warehouse.at(spark, root)
    run_id, _ = wh.unfinished_or_latest(source_dir)
    if run_id is None:
        run_id = wh.start_run(source_dir)
    return wh.finish_run(run_id, source_dir)


def refresh_warehouse_incrementally(spark: SparkSession, delivery_dir: str, root: str | None = None,
                                    base_run: str | None = None) -> DataFrame:
    """Load a delivery of new raw rows on top of the warehouse.

    ``delivery_dir`` holds the six raw tables with the new rows only.  They
    become the next version of ``base_run`` (default: the latest version,
    published or not), whose tables equal those of a build over all raw rows
    together.  Earlier raw rows aren't read.  The version is audited and
    published like a build; a stopped refresh is finished by the next call, and
    a delivery that the version already holds changes nothing.

    Returns the row counts of each table before and after, and how many rows
    were added and removed.
    """
    wh = Warehouse.at(spark, root)
    base_run = base_run or wh.latest_version()
    if base_run is None:
        raise RuntimeError("no warehouse version to refresh: build one first")
    before = wh.commits(base_run)
    if wh.holds_delivery(base_run, delivery_dir):
        return spark.createDataFrame(
            [(t, before[t]["rows_total"], 0, 0, before[t]["rows_total"]) for t in TABLE_ORDER], REFRESH_SCHEMA)
    run_id, _ = wh.unfinished_or_latest(delivery_dir, base_run)
    run_id = run_id or wh.start_run(delivery_dir, base_run)
    wh.finish_run(run_id, delivery_dir, base_run)
    after, stores = wh.commits(run_id), "dim_store_details"
    removed = {stores: wh.table(base_run, stores).exceptAll(wh.table(run_id, stores)).count()}
    rows = []
    for t in TABLE_ORDER:
        old, new, gone = before[t]["rows_total"], after[t]["rows_total"], removed.get(t, 0)
        rows.append((t, old, new - old + gone, gone, new))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def written_run(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """The latest run of these sources with all its tables written; what is
    missing is written first, without auditing or publishing it."""
    wh = Warehouse.at(spark, root)
    run_id, _ = wh.unfinished_or_latest(source_dir)
    run_id = run_id or wh.start_run(source_dir)
    wh.write_missing_tables(run_id, source_dir)
    return run_id


def new_export_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one export under the warehouse root."""
    return f"{warehouse_root(spark, root)}/exports/{name}/{_now()}-{uuid.uuid4().hex[:8]}"
