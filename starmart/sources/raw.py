"""Raw source tables as the load jobs receive them.

Every raw table is read with its declared schema from
``<source_dir>/<name>.parquet``; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import null_tokens
from starmart.schema import CSV_NULL_TOKENS, RAW_SCHEMAS


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema and as its files are split."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


def extract_card_rows(rows: DataFrame) -> DataFrame:
    """Stack the table rows of all card document pages, without the header
    row that each page repeats (a row whose four card fields hold their own
    column names).  Nothing is trimmed or retyped; repeats stay."""
    names = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
    is_header = F.lit(True)
    for n in names:
        is_header = is_header & F.coalesce(F.col(n) == F.lit(n), F.lit(False))
    return rows.where(~is_header).select(*names, "source_file", "page_number")


def read_product_listing(rows: DataFrame, key: str = "row_no") -> DataFrame:
    """Products CSV rows as text, with the usual missing-value tokens
    (``NULL``, ``N/A``, ``nan``, the empty text, ...) turned into NULL in
    every column but the row number."""
    return rows.select(
        *[F.col(c) if c == key else null_tokens(c, CSV_NULL_TOKENS).alias(c) for c in rows.columns]
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_raw_stream(spark: SparkSession, source_dir: str, name: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """A raw table as a stream of appended files, read with its declared
    schema.  The table may be one file (``<name>.parquet``) or a folder of
    part files that grows as new rows land."""
    path = raw_path(source_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


# -- reference SQL (DuckDB) over the raw tables -------------------------------

EXTRACT_CARD_ROWS_SQL = """
SELECT card_number, expiry_date, card_provider, date_payment_confirmed, source_file, page_number
FROM card_document_rows
WHERE NOT (coalesce(card_number = 'card_number', false) AND coalesce(expiry_date = 'expiry_date', false)
  AND coalesce(card_provider = 'card_provider', false)
  AND coalesce(date_payment_confirmed = 'date_payment_confirmed', false))
"""
