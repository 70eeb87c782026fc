"""Find benchmark passages in documents with a prefix-filtered set join.

A passage is a window of consecutive words of an item, seen as a set of shingles.
A document can hold the window only if it holds all of its shingles, so looking
up the one that is rarest in the corpus is enough; where that one occurs fixes
where the window would have to lie, and the words there are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.workspace import for_python, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: ASCII other than letters and digits parts words; A-Z are lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
SHINGLE = 5
#: Distinct windows sent to the executors at once; more take another pass each.
BLOCK = 200_000
#: Shingles in one stored run; longer runs overlap by a window.
RUN = 64


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Each item's windows as word arrays; a shorter item is one window."""
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select("item_id", F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words")).where(
        "size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words"))


class ShingleIndex:
    """Numbers of known shingles, looked up for all places of a text at once."""

    def __init__(self, windows: list[list[str]]):
        self.words = {w.encode(): i for i, w in enumerate(sorted({w for x in windows for w in x}), 1)}
        self.tables, self.of_window, first = [], [()] * len(windows), 0
        sized: dict[int, list[int]] = {}
        for i, x in enumerate(windows):
            sized.setdefault(min(SHINGLE, len(x)), []).append(i)
        for size, at in sorted(sized.items()):
            coded = [[self.words[w.encode()] for w in windows[i]] for i in at]
            shingles = sorted({tuple(c[k:k + size]) for c in coded for k in range(len(c) - size + 1)})
            numbers = {s: first + i for i, s in enumerate(shingles)}
            for i, c in zip(at, coded):
                self.of_window[i] = [numbers[tuple(c[k:k + size])] for k in range(len(c) - size + 1)]
            rows, factors = np.array(shingles, np.uint64), self._factors(np.array(shingles, np.uint64))
            keys = (rows * factors).sum(axis=1, dtype=np.uint64)
            order = np.argsort(keys)
            self.tables.append((size, factors, keys[order], rows[order], order + first))
            first += len(shingles)

    @staticmethod
    def _factors(rows: np.ndarray) -> np.ndarray:
        """Multipliers under which all rows have different sums."""
        for seed in range(100):
            factors = np.random.default_rng(seed).integers(1, 2 ** 63, rows.shape[1], np.uint64) * np.uint64(2) + np.uint64(1)
            if len(np.unique((rows * factors).sum(axis=1, dtype=np.uint64))) == len(rows):
                return factors
        raise ValueError("no multipliers keep the shingles apart")

    def runs(self, text: str) -> tuple[int, list[tuple[int, list[int]]]]:
        """The text's word count, and its runs of known shingles: start and numbers."""
        words = text.encode("utf-8", "surrogatepass").translate(FOLD).split()
        codes = np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words))
        runs = []
        for size, factors, keys, rows, numbers in self.tables:
            n = len(codes) - size + 1
            if n < 1:
                continue
            known = codes > 0
            at = np.flatnonzero(np.logical_and.reduce([known[i:n + i] for i in range(size)]))
            if not len(at):
                continue
            here = codes[at[:, None] + np.arange(size)]
            place = np.minimum(np.searchsorted(keys, (here * factors).sum(axis=1, dtype=np.uint64)), len(keys) - 1)
            same = (rows[place] == here).all(axis=1)
            at, found = at[same], numbers[place[same]]
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) != 1) + 1) if len(at) else ():
                for i in range(0, len(part), RUN):
                    end = part[i:i + 2 * RUN]
                    runs.append((int(at[part[i]]), found[end].tolist()))
        return len(words), runs


def _scan(docs: DataFrame, index: ShingleIndex) -> DataFrame:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("shingles", pa.list_(pa.int32()))]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.runs(t.as_py() or "") for t in batch.column(2)]
            runs = [[{"start": s, "shingles": x} for s, x in r] for _, r in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([n for n, _ in found], pa.int64()), pa.array(runs, kind)],
                ["doc_id", "text_key", "n_words", "runs"])

    return for_python(docs).mapInArrow(
        each, "doc_id long, text_key long, n_words long, runs array<struct<start int, shingles array<int>>>")


def _occurrences(scan: DataFrame, windows: DataFrame, longest: int) -> DataFrame:
    """Where the windows occur: doc_id, text_key, start, length, window."""
    runs = scan.select("doc_id", "text_key", "n_words", F.explode("runs").alias("run"))
    seen = runs.select("doc_id", "text_key", "n_words", F.col("run.start").alias("run_start"), "run.shingles",
                       F.posexplode("run.shingles").alias("place", "shingle"))
    counts = seen.groupBy("shingle").agg(F.count("*").alias("count"))
    ordered = windows.select("window", F.posexplode("shingles").alias("offset", "shingle")).join(
        F.broadcast(counts), "shingle", "left")  # at most the shingles of one block
    rarest = ordered.groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest"))
    prefixes = stored(windows.join(rarest, "window").where("rarest.count > 0").select(
        "window", "length", F.col("shingles").alias("wanted"), "rarest.shingle", "rarest.offset"), "prefixes")
    start = F.col("run_start") + F.col("place") - F.col("offset")
    return (seen.join(F.broadcast(prefixes), "shingle")  # at most BLOCK rows
            .where((F.col("place") >= F.col("offset")) & (start + F.col("length") <= F.col("n_words")))
            .where(F.slice("shingles", F.col("place") - F.col("offset") + 1, F.size("wanted")) == F.col("wanted"))
            .select("doc_id", "text_key", start.alias("start"), "length", "window").distinct())


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a window of any item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Returns doc_id,
    ``n_words``, ``n_hit``, ``n_items`` (items with an occurring window),
    ``items_sha256`` (of their ids, sorted as text and joined by commas) and
    ``contaminated``.  Null texts have no words and items without words no
    windows; an item without an id marks words but isn't listed.  Repeated rows
    get the same result each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    owned = stored(item_windows(items, window), "item-windows")
    distinct = owned.select("words").distinct()
    blocks = max(1, -(-distinct.count() // BLOCK))
    block = F.pmod(F.xxhash64("words"), F.lit(blocks))
    key = ["doc_key", "text_key"]
    keyed = lambda df: df.withColumn("doc_key", F.coalesce("doc_id", F.lit(-1)))
    found = None
    for i in range(blocks):
        words = sorted(r.words for r in distinct.where(block == i).collect())
        index = ShingleIndex(words)
        windows = spark.createDataFrame(
            [(w, s, len(w)) for w, s in zip(words, index.of_window)],
            "words array<string>, shingles array<int>, length int").withColumn("window", F.xxhash64("words"))
        scan = stored(_scan(docs, index), "shingle-runs")
        here = _occurrences(scan, windows.drop("words"), window)
        found = here if found is None else found.unionByName(here)
    found = stored(keyed(found), "occurrences")

    before = F.max(F.col("start") + F.col("length")).over(
        Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("start") + F.col("length") - F.greatest("start", F.coalesce(before, F.lit(0))))
    hits = found.select(*key, "start", "length").distinct().select(*key, fresh.alias("fresh")).groupBy(*key).agg(
        F.sum("fresh").alias("n_hit"))
    names = found.select(*key, "window").join(owned.select(F.xxhash64("words").alias("window"), "item_id"), "window")
    names = names.groupBy(*key).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    n_hit, listed = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return keyed(scan).join(hits.join(names, key, "left"), key, "left").select(
        "doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
