"""The store-details API: its call log and the records it yields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schema import STORE_RECORD_KEYS, STORE_RECORD_SCHEMA


def is_store_record(status_code: Column, body: Column) -> Column:
    """A successful call whose body is a JSON object with a ``store_code``
    key ('Store not found' and error bodies are not)."""
    has_key = F.array_contains(F.json_object_keys(body), "store_code")
    return (status_code == 200) & F.coalesce(has_key, F.lit(False))


def latest_store_calls(calls: DataFrame) -> DataFrame:
    """The one logged call per store id that counts: the store record with
    the latest ``fetched_at``, ties going to the greatest body text.  Chosen
    by a partial aggregation before any JSON record is decoded."""
    found = is_store_record(F.col("status_code"), F.col("body"))
    return (calls.where(found).groupBy("store_id")
            .agg(F.max(F.struct("fetched_at", "body", "status_code")).alias("_w"))
            .select("store_id", "_w.fetched_at", "_w.status_code", "_w.body"))


def parse_store_responses(calls: DataFrame) -> DataFrame:
    """Reduce the logged API calls to one store record per store id; only
    the body that counts is parsed, with the declared record schema."""
    rec = F.from_json(F.col("body"), STORE_RECORD_SCHEMA)
    return latest_store_calls(calls).select("store_id", *[rec[k].alias(k) for k in STORE_RECORD_KEYS])


def store_fetch_summary(calls: DataFrame) -> DataFrame:
    """Per store id: calls, failed calls, first and last call time, the
    status of the latest call (ties: largest status) and whether a store
    record was obtained -- all in one aggregation over the call log."""
    cand = is_store_record(F.col("status_code"), F.col("body"))
    return calls.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("status_code") != 200, 1)).alias("failed_calls"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.struct("fetched_at", "status_code"))["status_code"].alias("final_status"),
        F.coalesce(F.max(cand), F.lit(False)).alias("found"),
    )


# -- reference SQL (DuckDB) over the raw call log -----------------------------

STORE_FETCH_SUMMARY_SQL = """
SELECT store_id, count(*)::BIGINT AS calls, count(*) FILTER (WHERE status_code <> 200)::BIGINT AS failed_calls,
       min(fetched_at)::TIMESTAMP AS first_fetched_at, max(fetched_at)::TIMESTAMP AS last_fetched_at,
       arg_max(status_code, (fetched_at, status_code))::INT AS final_status,
       coalesce(bool_or(status_code = 200 AND coalesce(list_contains(json_keys(body), 'store_code'), false)), false)
       AS found
FROM store_responses GROUP BY store_id
"""
