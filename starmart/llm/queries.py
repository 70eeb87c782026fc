"""The jobs of this package over a folder of tables, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    archive, decontaminate, fill_middle, language_id, main_text, minhash, neighbours, packing, resampling, sharding, simhash,
    suffix_dedup, url_trust,
)
from starmart.llm.url_trust import Rule
from starmart.llm.workspace import new_folder

SHARDS = 16
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A public tokenizer's file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 equal shards by rendezvous hashing."""
    return sharding.shard_records(table(spark, folder, "documents"), "doc_id", "text", [1.0] * SHARDS)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """An allow or block verdict for every page's url."""
    return url_trust.judge_urls(table(spark, folder, "pages"), URL_RULES)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a content-addressed WARC archive and read back."""
    place = new_folder(spark, "warc")
    archive.write_archive(table(spark, folder, "pages"), place)
    return archive.read_archive(spark, place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2,048-token sequences."""
    return packing.pack(table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near-duplicates each belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with what they share with the benchmark in 10-word windows."""
    return decontaminate.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Learned from the documents that aren't held out."""
    return language_id.train(docs.where(~language_id.held_out()),
                             language_id.vocabulary_pieces(vocabulary_file("piece_bpe_32k.model")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth is held out from learning."""
    docs = table(spark, folder, "documents")
    return language_id.identify(docs.select("doc_id", "text"), language_model(docs)).select(
        "row.doc_id", "lang_pred", "score").select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen earlier."""
    return suffix_dedup.remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    rows = table(spark, folder, "embeddings")
    vectors = neighbours.usable_vectors(rows, neighbours.usual_dimension(rows))
    queries = vectors.where("vec_id % 100 = 0").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    return neighbours.search(neighbours.build_index(vectors), queries, 10)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all documents rearranged around a middle, with digests of the result
    and of the text that it gives back."""
    return fill_middle.fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the rank of the tenth that is drawn for its likeness to the benchmark."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of those that share four fifths of their word pairs."""
    return minhash.near_duplicates(table(spark, folder, "documents"))
