"""Connectors for the raw sources as they exist outside the sample tables:
a database table, paged card documents, the store-details API, the
products CSV and the sale-times JSON document, plus the table sink.

Each reader returns the raw text columns that the load jobs expect.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import json
import sys
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from starmart.schema import RAW_SCHEMAS
from starmart.sources.raw import read_product_listing
from starmart.sources.store_api import parse_store_responses

# Functions of this module run inside Python tasks; ship them by value so
# executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# -- database tables -----------------------------------------------------------

def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table, split into ``num_partitions`` parallel
    range queries on a numeric ``partition_column`` (for example the
    orders' ``level_0``).  The bounds come from one MIN/MAX query that the
    database answers; Spark then issues one range query per partition."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f'SELECT MIN("{partition_column}") AS lo, '
                               f'MAX("{partition_column}") AS hi FROM {table}')
              .load().first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo,
                           upperBound=hi + 1, numPartitions=max(1, num_partitions),
                           properties=props)


def write_replace(df: DataFrame, target: str, fmt: str = "parquet",
                  jdbc_url: str | None = None, properties: dict[str, str] | None = None,
                  partition_by: list[str] | None = None) -> None:
    """Create or replace a table from a frame: a Parquet folder, a catalog
    table (``fmt="table"``) or a database table (``fmt="jdbc"``)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "jdbc":
        writer.jdbc(jdbc_url, target, properties=dict(properties or {}))
    elif fmt == "table":
        writer.saveAsTable(target)
    else:
        writer.format(fmt).save(target)


# -- paged documents -------------------------------------------------------------

DOCUMENT_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")]
    + [T.StructField("source_file", T.StringType()), T.StructField("page_number", T.IntegerType())]
)

PageDecoder = Callable[[bytes], Iterator[tuple[int, list[list[str]]]]]


def form_feed_pages(content: bytes) -> Iterator[tuple[int, list[list[str]]]]:
    """Decode a paged text document: pages separated by form feeds, each
    page a comma-separated table whose first line is its header.  Yields
    (page number, rows as lists of cells), the header row included."""
    text = content.decode("utf-8")
    for i, page in enumerate(text.split("\f"), start=1):
        rows = [r for r in csv.reader(io.StringIO(page)) if r]
        if rows:
            yield i, rows


def json_pages(content: bytes) -> Iterator[tuple[int, list[list[str | None]]]]:
    """Decode a document of the form ``{"title": ..., "pages": [{"page": 1,
    "rows": [[...], ...]}]}``, which keeps null and empty cells apart."""
    for page in json.loads(content)["pages"]:
        yield page["page"], page["rows"]


def json_title(content: bytes) -> str:
    """The title that such a document gives itself."""
    return json.loads(content)["title"]


def scan_document_tables(spark: SparkSession, path: str,
                         decode: PageDecoder = form_feed_pages,
                         glob: str | None = None, title: Callable[[bytes], str] | None = None) -> DataFrame:
    """Stack the table rows of every page of every document under ``path``
    into one table with the document's name and page number.

    Documents are read as binary files, so each document is decoded by
    one Python task and the work scales with the number of documents.  The
    decoder (PDF table extraction or any other) is passed in; rows are
    returned as found, header rows included, and
    :func:`starmart.sources.raw.extract_card_rows` removes the headers.
    A document is called by its file name, or as ``title`` finds in its content.
    One that can't be decoded stops the job with an error that names it.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "content")
    names = [f.name for f in DOCUMENT_ROW_SCHEMA.fields[:4]]

    def cells(name, content):
        for page, rows in decode(content):
            for r in rows:
                if len(r) > 4:
                    raise ValueError(f"page {page}: a row has {len(r)} cells, not 4: {r}")
                yield *r, *[None] * (4 - len(r)), name, page

    def explode_pages(batches):
        for pdf in batches:
            for file, content in zip(pdf["path"], map(bytes, pdf["content"])):
                try:
                    rows = list(cells(title(content) if title else str(file).rsplit("/", 1)[-1], content))
                except Exception as err:
                    raise ValueError(f"{file} can't be decoded: {err}") from err
                for i in range(0, len(rows), 10_000):
                    yield pd.DataFrame(rows[i:i + 10_000], columns=[*names, "source_file", "page_number"], dtype=object)

    return files.mapInPandas(explode_pages, DOCUMENT_ROW_SCHEMA)


# -- the store-details API ------------------------------------------------------------

CALL_LOG_SCHEMA = RAW_SCHEMAS["store_responses"]

#: Gets a store id, and the row's other values if the ids come with any.
Fetch = Callable[..., tuple[int, str]]


def http_fetcher(url_template: str, headers: dict[str, str] | None = None,
                 timeout: float = 10.0) -> Fetch:
    """A fetch function for ``scan_rest_by_id``: GET ``url_template``
    formatted with the id, returning (status code, body text)."""

    def fetch(store_id: int) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url_template.format(store_id), headers=headers or {})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return fetch


#: Statuses worth another call; 599 stands for a call that got no answer.
TRANSIENT = (429, 500, 502, 503, 504, 599)


def scan_rest_by_id(spark: SparkSession, ids: int | DataFrame, fetch: Fetch, num_partitions: int = 8,
                    retries: int = 3, retry_on: tuple[int, ...] = TRANSIENT,
                    backoff_seconds: float = 0.5) -> DataFrame:
    """Fetch one record per id in parallel and log every call.

    ``ids`` is their number, for ids from 0 on, or a table whose first column
    holds them.  They are spread over ``num_partitions`` tasks, which caps concurrency.
    A transient status is retried up to ``retries`` times; every attempt
    becomes one log row (store_id, fetched_at, status_code, body), so ids
    that are not found or keep failing are visible rather than dropped.
    Spark may run a task again, so write the log once and read on from
    the written copy (see :func:`fetch_store_details`).
    """

    def call_all(batches):
        for pdf in batches:
            out: list[dict[str, Any]] = []
            for sid, *others in zip(*(pdf[c] for c in pdf.columns)):
                for attempt in range(retries + 1):
                    try:
                        status, body = fetch(int(sid), *others)
                    except Exception as err:
                        status, body = 599, json.dumps({"message": str(err)})
                    out.append({"store_id": int(sid), "fetched_at": _dt.datetime.now(),
                                "status_code": int(status), "body": body})
                    if status not in retry_on or attempt == retries:
                        break
                    time.sleep(backoff_seconds * (2 ** attempt))
            yield pd.DataFrame(out, columns=["store_id", "fetched_at", "status_code", "body"])

    if isinstance(ids, DataFrame):
        asked = ids.repartition(max(1, num_partitions), ids.columns[0])
    else:
        asked = spark.range(0, ids, numPartitions=max(1, num_partitions))
    return asked.mapInPandas(call_all, CALL_LOG_SCHEMA)


def fetch_store_details(spark: SparkSession, ids: int | Callable[[], int] | DataFrame, fetch: Fetch,
                        log_path: str, num_partitions: int = 8, retries: int = 3,
                        backoff_seconds: float = 0.5) -> DataFrame:
    """Fetch every store id in parallel with retries and log the calls.

    ``ids`` is the store count, a function that asks for it, or a table of ids.
    The log in ``log_path`` is the work list: ids with an answer in it aren't
    asked again.  Every task's calls are kept as soon as it ends, so a fetch that
    was stopped goes on where it was when called again; more partitions lose
    less.  Returns the written log, so later steps never call the API.  Fails if
    any id still has no answer after all retries.
    """
    if not isinstance(ids, DataFrame):
        ids = spark.range(ids() if callable(ids) else int(ids)).withColumnRenamed("id", "store_id")
    # An empty batch makes the folder, which a first call has to read before it asks.
    spark.createDataFrame([], CALL_LOG_SCHEMA).write.mode("append").parquet(log_path)
    read = spark.read.schema(CALL_LOG_SCHEMA)
    answered = read.parquet(log_path).where(~F.col("status_code").isin(*TRANSIENT)).select("store_id").distinct()
    missing = ids.join(answered, "store_id", "left_anti")
    if not missing.isEmpty():
        # With this committer a finished task's file stays even if the job fails.
        (scan_rest_by_id(spark, missing, fetch, num_partitions, retries, backoff_seconds=backoff_seconds)
         .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(log_path))
    log = read.parquet(log_path)
    answered = F.max((~F.col("status_code").isin(*TRANSIENT)).cast("int"))
    silent = log.groupBy("store_id").agg(answered.alias("answered")).where("answered = 0")
    if some := [r.store_id for r in silent.orderBy("store_id").take(5)]:
        raise RuntimeError(f"no answer for store ids after {retries} retries, among them {some}; see {log_path}")
    return log


def fetched_stores(log: DataFrame) -> DataFrame:
    """Per store id of a call log: whether a store was found, its code, and the
    number of final answers (calls that didn't fail for the time being)."""
    final = log.where(~F.col("status_code").isin(*TRANSIENT)).groupBy("store_id").agg(F.count(F.lit(1)).alias("final_answers"))
    records = parse_store_responses(log).select("store_id", "store_code", F.lit(True).alias("found"))
    return final.join(records, "store_id", "left").select(
        "store_id", F.coalesce("found", F.lit(False)).alias("found"), "store_code", "final_answers")


# -- CSV and JSON documents --------------------------------------------------------

def scan_products_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the products CSV as text with its declared columns.  The blank
    first header becomes ``row_no``; missing-value tokens become NULL.
    ``multi_line`` allows quoted line breaks but stops Spark from
    splitting a file across tasks, so it is off unless needed."""
    schema = RAW_SCHEMAS["product_listing"]
    df = (spark.read.schema(schema).option("header", True).option("escape", '"')
          .option("multiLine", multi_line).csv(path))
    return read_product_listing(df)


def scan_product_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all products CSV files under ``path`` with every character as it stands.

    Columns go by each file's own header, in any order; its blank name is
    ``row_no``.  Quoted fields may hold any line breaks, so one task reads one file.
    Fields missing at a record's end are NULL.  A record with more fields than its
    header, an unknown column or broken quoting stops the job with an error that
    names the file.  :func:`scan_products_csv` splits files of one record a line.
    """
    schema = RAW_SCHEMAS["product_listing"]
    names = schema.fieldNames()

    def records(content: bytes):
        csv.field_size_limit(2 ** 31 - 1)
        lines = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True)
        header = [c or names[0] for c in next(lines, [])]
        if unknown := set(header) - set(names) or len(set(header)) < len(header):
            raise ValueError(f"its header has unknown or repeated columns: {unknown}")
        for record in lines:
            if len(record) > len(header):
                raise ValueError(f"the record in line {lines.line_num} has {len(record)} fields, not {len(header)}")
            if record:
                found = dict(zip(header, record))
                yield [found.get(c) for c in names]

    def rows_of(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                try:
                    rows = list(records(bytes(content)))
                except (ValueError, csv.Error) as err:
                    raise ValueError(f"{name} can't be read: {err}") from err
                for i in range(0, len(rows), 10_000):
                    yield pd.DataFrame(rows[i:i + 10_000], columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return read_product_listing(files.select("path", "content").mapInPandas(rows_of, schema))


def _unique(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    found = dict(pairs)
    if len(found) != len(pairs):
        raise ValueError("an object repeats a key")
    return found


def document_rows(text: str | bytes) -> list[dict[str, Any]]:
    """Rows of one JSON table: ``{column: {row label: value}}``,
    ``{column: [values]}`` or ``[{column: value}]``.  Numbers keep their text;
    anything else is an error."""
    doc = json.loads(text, object_pairs_hook=_unique, parse_int=str, parse_float=str)
    if isinstance(doc, list) and all(isinstance(r, dict) for r in doc):
        return doc
    columns = list(doc.values()) if isinstance(doc, dict) else [None]
    if all(isinstance(c, dict) for c in columns):
        labels = dict.fromkeys(label for c in columns for label in c)
        return [{name: c.get(label) for name, c in doc.items()} for label in labels]
    if all(isinstance(c, list) for c in columns):
        if len({len(c) for c in columns}) > 1:
            raise ValueError("its value lists have unequal lengths")
        return [dict(zip(doc, values)) for values in zip(*columns)]
    raise ValueError("it is neither columns of rows, columns of values nor a list of records")


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every file under ``path``, each one JSON table in any layout of
    :func:`document_rows`, into rows of text.

    A value that is missing or null is NULL.  A file in another layout stops the
    job with an error that names it.  One task reads one document.
    """
    names = schema.fieldNames()

    def as_text(value: Any) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    def rows_of(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                try:
                    rows = document_rows(bytes(content))
                except ValueError as err:
                    raise ValueError(f"{name} holds no table that can be read: {err}") from err
                for i in range(0, len(rows), 10_000):
                    part = rows[i:i + 10_000]
                    yield pd.DataFrame({c: pd.Series([as_text(r.get(c)) for r in part], dtype=object) for c in names})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInPandas(rows_of, schema)


def scan_columnar_json(spark: SparkSession, path: str, layout: str = "records") -> DataFrame:
    """Read the sale-times JSON into rows of text.

    ``records``: one JSON object per line (splittable; preferred).
    ``list`` and ``columns``: one whole table per file, see
    :func:`scan_json_documents`.
    """
    schema = RAW_SCHEMAS["sale_times"]
    if layout == "records":
        return spark.read.schema(schema).json(path)
    if layout not in ("list", "columns"):
        raise ValueError(f"unknown layout {layout!r}")
    return scan_json_documents(spark, path, schema)
