"""Prepare documents for training: five stages from raw texts to packed sequences.

``run(spark, folder)`` takes ``documents.parquet`` in ``folder`` through all
``STAGES``.  Each stage is a function of the session, the documents that its
predecessor kept and the folder; its result is written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, language_id, packing, queries, simhash, suffix_dedup
from starmart.llm.workspace import among, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language, which takes the place of the one they came with."""
    found = language_id.identify(docs, queries.language_model(docs)).where("lang_pred <> 'und'")
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, stored with a ``row_number`` of its
    own, as a doc_id can be missing or shared."""
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_number")), "numbered-documents")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest doc_id, or
    one without a doc_id if none has any."""
    rows = numbered(docs)
    found = simhash.near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("row_number"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    firsts = found.join(rows.select("row_number", "row.doc_id"), "row_number").groupBy("component_id").agg(
        F.min(order).alias("first")).select("first.row_number")
    return rows.join(firsts, "row_number", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 100-byte strings seen earlier; those with nothing left go.

    Characters that lose part of their bytes go too.
    """
    cut = suffix_dedup.remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.translate(F.make_valid_utf8(text), "\ufffd", ""))
    cut = cut.select("row", whole.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no 10-word window with the benchmark."""
    rows = numbered(docs)
    found = decontaminate.find_contamination(
        rows.select(F.col("row_number").alias("doc_id"), "row.text"), queries.table(spark, folder, "benchmark"))
    clean = found.where("not contaminated").select(F.col("doc_id").alias("row_number"))
    return among(rows, clean, "row_number").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens."""
    return packing.pack(docs, queries.vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
