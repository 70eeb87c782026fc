"""A content-addressed archive of WARC records.

Payload bytes are stored once under their SHA-256 digest; the exact header of
every record is stored apart.  Joining the two restores the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.workspace import join_counted

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32: every 5 hexadecimal digits make 4 of base 32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), DIGITS_32, BASE32)


def _record_uri(number: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), number.cast("string"), F.lit(">"))


def _header() -> Column:
    """The record's header lines, ended by an empty line."""
    revisit = F.col("record_type") == "revisit"
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), "[\\r\\n]+", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"),
        F.lit("\r\nWARC-Record-ID: "), F.coalesce(_record_uri(F.col("page_id")), F.lit("<urn:record:none>")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: "), _record_uri(F.col("refers_to")))).otherwise(F.lit("")),
        F.lit("\r\nContent-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string"),
        F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Store a record for each row of ``pages`` (page_id, url, html).

    Of the records with equal payloads of ``least_bytes`` or more, the one with
    the largest page_id is the response and the others revisit it; repeated rows
    of that page are responses too, as are rows without a page_id whose payload
    no numbered page has.  A null html is an empty payload.  Equal digests with
    unequal second digests stop the job.
    """
    spark = pages.sparkSession
    records = (pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
               .withColumn("digest", F.sha2("payload", 256)))
    proof = F.xxhash64("payload")
    payloads = records.groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count("*").alias("n"),
        F.min(proof).alias("_least"), F.max(proof).alias("_most"), F.first("payload").alias("payload"))
    same = F.when(F.col("_least") == F.col("_most"), F.col("payload")).otherwise(
        F.raise_error(F.lit("two payloads share a SHA-256 digest")).cast("binary"))
    (payloads.select("digest", "response", "n", F.octet_length("payload").cast("long").alias("payload_bytes"),
                     sha1_base32(F.col("payload")).alias("payload_digest"), same.alias("payload"))
     .write.parquet(f"{folder}/payloads"))

    known = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "response", "n", "payload_bytes", "payload_digest")
    revisit = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("response"))
    (join_counted(records.select("page_id", "url", "digest"), known, ["digest"], "page_id")
     .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
     .withColumn("refers_to", F.when(revisit, F.col("response")))
     .select("page_id", "url", "digest", _header().alias("header"))
     .write.parquet(f"{folder}/headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records with their header and full payload.

    Digests and lengths are taken anew from the stored bytes, ``record_type`` and
    ``refers_to`` from the header; bytes that no longer match their address stop
    the job.
    """
    refers_to = F.regexp_extract("header", "\r\nWARC-Refers-To: <urn:record:(-?[0-9]+)>\r\n", 1)
    headers = spark.read.parquet(f"{folder}/headers").select(
        "*", F.regexp_extract("header", "\r\nWARC-Type: ([a-z]+)\r\n", 1).alias("record_type"),
        F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"))
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.lit("a stored payload is damaged")).cast("binary"))
    payloads = (spark.read.parquet(f"{folder}/payloads").withColumn("payload", intact)
                .select("digest", "n", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                        sha1_base32(F.col("payload")).alias("payload_digest")))
    return join_counted(headers, payloads, ["digest"], "page_id").drop("n", "digest")


def record_bytes() -> Column:
    """A restored row as the bytes of its WARC record; a revisit has no block."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n"))
