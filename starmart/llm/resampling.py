"""Draw the documents that look most like a target, by importance resampling.

The corpus and the target are each described by how often their word n-grams fall
into hashed buckets.  A document weighs what its n-grams gain in probability under
the target; random noise on the weights makes the highest scores a sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.fill_middle import drawn
from starmart.llm.workspace import for_python, stored

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of a text scanned at once.
SLICE = 1 << 20


def spans(words: int) -> regex.Pattern:
    """Matches runs of so many words, parted by single spaces, at every word."""
    return regex.compile(rb"(?<![^ ])(?:[^ ]++ ){%d}[^ ]++(?![^ ])" % (words - 1))


def scanned(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a folded text, and the bucket of each of its n-grams."""
    words = b" ".join(text.split())
    found, n_words = [], words.count(b" ") + bool(words)
    for n, pattern in enumerate(patterns):
        at = 0
        while at < len(words):
            stop = words.find(b" ", at + SLICE)
            stop = end = len(words) if stop < 0 else stop
            for _ in range(n):  # runs that start before the stop may end behind it
                following = words.find(b" ", end + 1)
                end = len(words) if following < 0 else following
            part = words[at:end]
            found.append(np.fromiter((zlib.crc32(part[slice(*m.span())]) for m in pattern.finditer(part, overlapped=True)),
                                     np.int64) % buckets)
            at = stop + 1
    return n_words, np.concatenate(found) if found else np.zeros(0, np.int64)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """doc_id, n_words, n_features and ``counts`` (bucket to number) of each row of
    ``texts`` (doc_id, text)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [spans(n + 1) for n in range(longest)]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                n_words, found = zip(*(scanned((t or b"").translate(FOLDED), patterns, buckets) for t in rows.column(1).to_pylist()))
                n_features = np.fromiter(map(len, found), np.int64)
                keys, numbers = np.unique(
                    np.repeat(np.arange(len(found)) * buckets, n_features) + np.concatenate(found), return_counts=True)
                edges = np.searchsorted(keys, np.arange(len(found) + 1) * buckets)
                counts = pa.MapArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys % buckets, pa.int32()), pa.array(numbers, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(n_words, pa.int64()), pa.array(n_features), counts],
                                                 ["doc_id", "n_words", "n_features", "counts"])

    return for_python(texts.select("doc_id", F.col("text").cast("binary"))).mapInArrow(
        each, "doc_id long, n_words long, n_features long, counts map<int, int>")


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """What a feature of each bucket gains under the target, in thousandths.

    The driver gets one number for each bucket, whatever the size of the corpus.
    """
    def totals(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.explode("counts").alias("bucket", "n")).groupBy("bucket").agg(F.sum("n").alias(name))

    both = (corpus.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
            .join(totals(corpus, "s"), "bucket", "left").join(totals(target, "t"), "bucket", "left").na.fill(0))
    whole = both.agg(F.sum("s").alias("s"), F.sum("t").alias("t")).first()
    s, t = F.col("s").cast("double") + 1, F.col("t").cast("double") + 1
    gain = F.floor(1000 * F.ln(t * float(whole.s + buckets) / (s * float(whole.t + buckets))))
    return np.array([r.gain for r in both.select("bucket", gain.alias("gain")).orderBy("bucket").collect()], np.int64)


def weighed(corpus: DataFrame, gains: np.ndarray) -> DataFrame:
    """The mean gain of each row's features, rounded down; 0 without any."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, n_features = batch.column(3), batch.column(2).to_numpy()
            sums = np.concatenate(([0], np.cumsum(gains[counts.keys.to_numpy()] * counts.items.to_numpy())))
            edges = counts.offsets.to_numpy()
            weights = (sums[edges[1:]] - sums[edges[:-1]]) // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])

    return corpus.mapInArrow(each, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int, key: Column) -> Column:
    """Gumbel noise in thousandths, decided by seed and key."""
    return F.floor(-1000 * F.ln(-F.ln((drawn(seed, key, 0) + 0.5) / 2.0 ** 32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Rank the ``percent`` of ``docs`` (doc_id, text) drawn to resemble ``target`` (text).

    Texts of at least ``least_words`` words can be drawn.  Features are all runs of
    1 to ``longest`` words.  Returns doc_id, n_features, weight, score and ``rank``
    for every row; rows that aren't drawn have no rank.  Equal scores go by doc_id,
    null last; rows that share a doc_id are ranked singly.  A null text has no words.
    """
    corpus = stored(bucket_counts(docs, longest, buckets), "bucket-counts")
    wanted = stored(bucket_counts(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets), "target-counts")
    scored = stored(weighed(corpus, bucket_gains(corpus, wanted, buckets)).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise(seed, F.col("doc_id"))).alias("score"),
        (F.col("n_words") >= least_words).alias("fit")), "scores")

    # Sorted over many tasks; a row's rank is its place in its task behind the rows of all earlier tasks.
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = stored(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "sorted-scores")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("fit").alias("fit"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    drawn_rows = (parts.agg(F.sum("fit")).first()[0] or 0) * percent // 100
    rank = F.col("base") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    # One row for each sorted partition: small at any size of the corpus.
    return placed.join(F.broadcast(bases), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn_rows, rank).alias("rank"))
