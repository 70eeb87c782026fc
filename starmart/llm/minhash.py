"""MinHash near-duplicates: fast similarity sketches, banding and exact confirmation.

A sketch has a fixed number of coordinates.  In each round every shingle is thrown
into one of them, and the least hash wins those still empty; later rounds throw all
shingles into a given coordinate, so that none stays empty.  Two sets agree in a
coordinate about as often as they share shingles, and most sets need few rounds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.workspace import among, for_python, join_counted, join_salted, stored

#: Coordinates of a sketch, and how many of them form a band.  Sets that share
#: four fifths of their shingles miss each other in all 32 bands once in 20 million.
COORDINATES, ROWS = 128, 4
BANDS = COORDINATES // ROWS
#: Sets of a bucket that all others are compared with first.
HUBS = 3
#: Sets on either side of a block of sketches, and shingles of the texts that are compared together.
SPAN, PLACE = 4096, 1 << 16
#: Shingles of all sets on one side of a block of sketches.
ROOM = 1 << 22
#: Bytes of a text whose words are hashed at once.
SLICE = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")
EMPTY = np.uint64(2 ** 64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct word shingles, sorted; all words if there are fewer."""
    parts, at = [], 0
    while at < len(text):
        stop = SPACE.search(text, at + SLICE)
        end = stop.start() if stop else len(text)
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, text[at:end].lower().split()), np.uint64))
        at = end
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    length = min(words, len(hashes))
    runs = np.zeros(len(hashes) - length + 1 if length else 0, np.uint64)
    for i in range(length):
        runs = _mix(runs * np.uint64(31) + hashes[i:i + len(runs)] + np.uint64(1))
    return np.unique(runs)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` hashes for each set; those of empty sets mean nothing."""
    found = np.full(len(sets) * COORDINATES, EMPTY)
    elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * COORDINATES):
        if not len(elements):
            break
        hashes = _mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) >> np.uint64(1)
        places = (hashes % np.uint64(COORDINATES)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        places = places + owners * COORDINATES
        free = found[places] == EMPTY
        np.minimum.at(found, places[free], hashes[free])
        unfinished = (found.reshape(-1, COORDINATES) == EMPTY).any(axis=1)[owners]
        elements, owners = elements[unfinished], owners[unfinished]
    return found.reshape(-1, COORDINATES)


def bands(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of each row, different from band to band."""
    grouped = sketch.reshape(len(sketch), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for i in range(ROWS):
        keys = _mix(keys * np.uint64(31) + grouped[:, :, i])
    return keys.view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    edges = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(rows.ravel()))


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text, n_shingles, ``content`` (a digest of the set of shingles), ``bands``
    and ``sketch`` (a byte of each coordinate) of each row of ``docs`` (doc_id, text)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                sets = [shingles(t or b"", words) for t in rows.column(1).to_pylist()]
                found = sketches(sets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(map(len, sets), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), _lists(bands(found)),
                     pa.array([s.tobytes() for s in (found >> np.uint64(20)).astype(np.uint8)], pa.binary())],
                    ["doc_id", "text", "n_shingles", "content", "bands", "sketch"])

    return for_python(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))).mapInArrow(
        each, "doc_id long, text binary, n_shingles long, content binary, bands array<long>, sketch binary")


def _in_blocks(rows: DataFrame, order: list[str], each: Callable, schema: str) -> DataFrame:
    """``each`` over the rows of every ``block``, which follow one another in the given order."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return for_python(rows.repartition(parts, "block").sortWithinPartitions("block", *order)).mapInArrow(each, schema)


def confirmed(pairs: DataFrame, texts: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """The links among ``pairs`` (a, b): those that share at least ``percent`` of their union.

    Pairs between the same two ``places`` (node, place) are compared together, so that
    a text travels once for all of them and not once for each pair.
    """
    for of, other in ("a", "b"), ("b", "a"):
        pairs = join_salted(pairs, places.select(F.col("node").alias(of), F.col("place").alias(f"place_{of}")), [of], other)
    pairs = stored(pairs.select(F.xxhash64("place_a", "place_b").alias("block"), "a", "b"), "pairs")
    wanted = pairs.select("block", F.explode(F.array("a", "b")).alias("node")).distinct().join(texts, "node")
    rows = pairs.withColumn("text", F.lit(None).cast("binary")).unionByName(
        wanted.select("block", F.col("node").alias("a"), F.lit(None).cast("long").alias("b"), "text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sets = None, {}
        for batch in batches:
            links = []
            for block, a, b, text in zip(*(column.to_pylist() for column in batch.columns)):
                if block != current:
                    current, sets = block, {}
                if b is None:
                    sets[a] = shingles(text, words)
                    continue
                both = np.concatenate((sets[a], sets[b]))
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                if 100 * shared >= percent * (len(both) - shared):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return stored(_in_blocks(rows, ["b", "a"], each, "a long, b long"), "links")


def marked(texts: DataFrame, words: int) -> DataFrame:
    """node, sketch and ``marks`` (two bytes of each shingle) of each row of ``texts`` (node, text, sketch)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [shingles(text, words).astype(np.uint16).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(marks, pa.binary())], ["node", "sketch", "marks"])

    return for_python(texts.select("node", "text", "sketch")).mapInArrow(each, "node long, sketch binary, marks binary")


def alike(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a listed and another row of one block that may be linked.

    Their sketches agree about as often as those of linked sets do, or more, and enough
    marks of one are found in the other.  Equal shingles have equal marks, so the marks
    rule out no link, and they leave few other pairs.

    ``rows``: block, other (false for listed rows), node, size, part, sketch, marks.
    """
    share = percent / 100
    least = COORDINATES * share - 6 * (COORDINATES * share * (1 - share)) ** 0.5

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, listed, present = None, [], np.zeros(1 << 16, bool)
        for batch in batches:
            block, other, node, size, part = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            sketch = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint8).reshape(-1, COORDINATES)
            marks = [np.frombuffer(m, np.uint16) for m in batch.column(6).to_pylist()]
            edges = np.flatnonzero((block[1:] != block[:-1]) | (other[1:] != other[:-1])) + 1
            found = [np.zeros((2, 0), np.int64)]
            for start, end in pairwise([0, *edges.tolist(), len(block)]):
                if block[start] != current:
                    current, listed = block[start], []
                run = slice(start, end)
                if not other[start]:
                    listed += zip(node[run], size[run], part[run], sketch[run].copy(), marks[run])
                    continue
                for one, length, own, its_sketch, its_marks in listed:
                    near = start + np.flatnonzero((part[run] != own) & (
                        100 * np.minimum(size[run], length) >= percent * np.maximum(size[run], length)))
                    near = near[np.count_nonzero(sketch[near] == its_sketch, axis=1) >= least]
                    if not len(near):
                        continue
                    present[its_marks] = True
                    starts = np.cumsum(size[near]) - size[near]
                    shared = np.add.reduceat(present[np.concatenate([marks[i] for i in near])], starts, dtype=np.int64)
                    present[its_marks] = False
                    near = near[(100 + percent) * shared >= percent * (size[near] + length)]
                    found.append(np.stack((np.minimum(node[near], one), np.maximum(node[near], one))))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["a", "b"])

    columns = rows.select("block", "other", "node", "size", "part", "sketch", "marks")
    return _in_blocks(columns, ["other"], each, "a long, b long").distinct()


def linked_nodes(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Map each linked node of ``nodes`` (node, size, bands) to the smallest node of
    its component.  ``texts`` has node, text and sketch.

    Sets meet in buckets of equal bands.  In each bucket all are compared with a few
    of them, the same in most buckets of a large group, which connects most that
    belong together.  Those still unconnected with the first are then held against all
    others of the bucket, by sketch and marks and then in full.  Large buckets are cut
    into blocks of ``SPAN`` by ``SPAN`` sets, so no link hangs on the size of a bucket.
    """
    keys = nodes.select("node", "size", F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    met = stored(join_counted(keys, shared, ["key"], "node"), "bucket-members")
    least = [F.min(F.struct(F.xxhash64(F.lit(i), "node").alias("rank"), "node", "size")) for i in range(HUBS)]
    hubs = stored(met.groupBy("key").agg(F.count("*").alias("n"), F.array(*least).alias("hubs")), "bucket-hubs")
    met = stored(join_counted(met.drop("n"), hubs, ["key"], "node"), "members-and-hubs")

    homes = stored(met.groupBy("node", "size").agg(F.min(F.col("hubs")[0]).getField("node").alias("home")), "homes")
    crowds = stored(homes.groupBy("home").agg(F.count("*").alias("n"), F.ceil(F.sum("size") / PLACE).alias("parts")), "home-sizes")
    places = stored(join_counted(homes, crowds, ["home"], "node").select(
        "node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).alias("place")), "places")
    candidates = stored(among(texts, places, "node"), "candidates")
    texts = candidates.select("node", "text")

    hubs = met.select("node", "size", F.explode("hubs").alias("hub")).where("node <> hub.node").where(
        100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
    links = confirmed(hubs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct(),
                      texts, places, words, percent)

    found = components(links)
    named = stored(met.join(found, "node", "left").select(
        "key", "node", "size", "n", F.col("hubs")[0]["node"].alias("first"), F.coalesce("component", "node").alias("part")),
        "named-members")
    firsts = stored(named.where("node = first").select("key", "n", F.col("part").alias("main")), "first-members")
    named = stored(join_counted(named.drop("n", "first"), firsts, ["key"], "node").drop("n"), "bucket-parts")
    outside = F.col("part") != F.col("main")
    mixed = stored(named.groupBy("key").agg(
        F.count("*").alias("n"), F.ceil(F.greatest(F.count("*") / SPAN, F.sum("size") / ROOM)).alias("across"),
        F.ceil(F.greatest(F.count_if(outside) / SPAN, F.sum(F.when(outside, F.col("size"))) / ROOM)).alias("down")).where("down > 0"),
        "mixed-buckets")
    rows = stored(join_counted(named, mixed, ["key"], "node"), "mixed-members")

    def dealt(rows: DataFrame, own: str, every: str) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("node"), own)).withColumn(every, F.explode(F.sequence(F.lit(1), every)))

    rows = dealt(rows.where("part <> main"), "down", "across").withColumn("across", F.col("across") - 1).withColumn(
        "other", F.lit(False)).unionByName(dealt(rows, "across", "down").withColumn("down", F.col("down") - 1).withColumn("other", F.lit(True)))
    rows = rows.withColumn("block", F.xxhash64("key", "across", "down")).join(marked(candidates, words), "node")
    further = confirmed(alike(rows, percent), texts, places, words, percent)
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(further))


def near_duplicates(docs: DataFrame, words: int = 2, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that share at least ``percent`` of
    their word shingles, directly or in steps.

    Returns doc_id, n_shingles, ``component_id`` (the smallest doc_id reachable) and
    ``kept`` (whether that is the row's own).  Null, empty and blank texts have no
    shingles and are linked with nothing.  Equal texts are compared once, however
    many there are.  Rows that share a doc_id each get a row; one without a doc_id
    counts as kept only if its whole group has none.
    """
    rows = stored(sketched(docs, words).withColumn("row", F.monotonically_increasing_id()), "sketches")
    groups = stored(rows.where("n_shingles > 0").groupBy("content").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct-sets")
    nodes = stored(among(rows.withColumnRenamed("row", "node"), groups, "node").select(
        "node", F.col("n_shingles").alias("size"), "bands"), "nodes")
    texts = rows.select(F.col("row").alias("node"), "text", "sketch")
    found = groups.join(linked_nodes(nodes, texts, words, percent), "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    firsts = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(found.join(firsts, "component").select("content", "n", "component_id"), "components")
    own = rows.select("doc_id", "n_shingles", "content")
    grouped = join_counted(own.where("n_shingles > 0"), named, ["content"], "doc_id").select("doc_id", "n_shingles", "component_id")
    alone = own.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
