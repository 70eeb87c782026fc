"""Remove byte strings that occurred earlier in the corpus, by blockwise suffix sorting.

Sorting all suffixes to the match length would move the corpus many times over.
Instead a covering sample of positions is chosen from the text itself: every
string of the match length has one sample, the least-hashed string of two fifths
its length, and equal strings have it at the same place.  The strings that share a sample
form a segment.  Segments get a rank, which is a hash of all their bytes, and are
sorted bucket by bucket; equal ranks settle long ties without the bytes.  Only
segments that agree in the sample and not in rank are sent with their bytes, and
their single strings are sorted too.  Texts are dealt out once and cut once, when
all repeats are known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.workspace import for_python, stored

#: Bytes of text for each bucket of sorted segments, and for each task that cuts texts.
BUCKET_BYTES = 16 << 20
#: Texts whose segments are gathered at once.
TEXTS = 2000
#: String starts looked at together; longer texts are read in parts.
SLICE = 1 << 19

COLUMNS = ["doc", "tag", "at", "count", "group", "value"]
SEGMENTS = "bucket int, doc array<long>, tag array<int>, at array<int>, count array<int>, `group` array<int>, value array<long>"
OPEN_SEGMENTS = ("bucket int, doc array<long>, tag array<int>, at array<int>, count array<int>, `group` array<long>, "
                 "sample array<int>, bytes array<binary>")
FINDINGS = "home int, doc array<long>, tag array<int>, at array<int>, count array<int>, sure array<boolean>"
CUT = "kept binary, n_bytes long, n_removed long, n_spans long"


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random codes of the bytes, and powers of an odd number and of its inverse."""
    codes = np.random.default_rng(1).integers(0, 2 ** 64, 256, np.uint64)
    base = 0x9E3779B97F4A7C15
    steps = np.array([[base], [pow(base, -1, 2 ** 64)]], np.uint64).repeat(2 * SLICE, axis=1)
    steps[:, 0] = 1
    return codes, *np.multiply.accumulate(steps, axis=1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substrings of a text from prefix sums."""

    def __init__(self, data: np.ndarray):
        codes, powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts, lengths, seed: int = 0) -> np.ndarray:
        return _mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts] + np.uint64(seed))

    def at_all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def segments(data: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts that share a sample: first start, how many, the
    sample's hash, the hash of all their bytes and where the sample starts."""
    part_length = 2 * width // 5
    place = np.uint64(2 * SLICE - 1)
    for begin in range(0, len(data) - width + 1, SLICE):
        part = data[begin:begin + SLICE + width - 1]
        hashes = Hashes(part)
        samples = hashes.at_all(part_length)
        least = (samples & ~place) | np.arange(len(samples), dtype=np.uint64)
        span, reach = 1, width - part_length + 1
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < reach:
            least = np.minimum(least[:span - reach], least[reach - span:])
        chosen = (least & place).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
        counts = np.diff(starts, append=len(chosen))
        yield (starts + begin, counts, samples[chosen[starts]], hashes.of(starts, counts + width - 1), chosen[starts] + begin)


def ranked(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Sort segments by sample, rank and position; tell the first of each rank,
    and those that repeat one from another position."""
    order = np.lexsort([rows[k] for k in ("at", "tag", "doc", "value", "group")])
    rows = {k: v[order] for k, v in rows.items()}
    first = np.ones(len(order), bool)
    first[1:] = (rows["group"][1:] != rows["group"][:-1]) | (rows["value"][1:] != rows["value"][:-1])
    origin = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    moved = np.logical_or.reduce([rows[k] != rows[k][origin] for k in ("doc", "tag", "at")]) if len(order) else first
    return rows, first, moved


def _dealt(rows: dict[str, np.ndarray], by: np.ndarray, key: str, kinds: dict[str, pa.DataType]) -> pa.Table:
    """One row of arrays for each value of ``by``."""
    order = np.argsort(by, kind="stable")
    by = by[order]
    edges = np.concatenate(([0], np.flatnonzero(np.diff(by)) + 1, [len(by)])) if len(by) else np.array([0])
    lists = {k: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(rows[k][order]).cast(kind))
             for k, kind in kinds.items()}
    return pa.table({key: pa.array(by[edges[:-1]], pa.int32()), **lists})


def _joined(table: pa.Table, names: list[str]) -> dict[str, np.ndarray]:
    return {k: table[k].combine_chunks().flatten().to_numpy(zero_copy_only=False) for k in names}


_KINDS = {"doc": pa.int64(), "tag": pa.int32(), "at": pa.int32(), "count": pa.int32()}


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
        data = (np.frombuffer(x.as_buffer(), np.uint8) if x.as_py() else np.zeros(0, np.uint8) for x in batch.column("data"))
        yield list(zip(batch.column("doc").to_pylist(), batch.column("tag").to_pylist(), data))


def _collect(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """The segments of all texts.

    Of equal ones in a batch only the first is sorted with the rest; the others
    are known to be repeats and travel as such (with group and value 0).  Within
    a bucket half of a sample's hash is enough: samples that it takes for one are
    told apart by their bytes later.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _texts(batches):
            found = [(np.full(len(at), doc), np.full(len(at), tag), at, count, group.view(np.int64), value.view(np.int64))
                     for doc, tag, data in texts for at, count, group, value, _ in segments(data, width)]
            if not found:
                continue
            rows, first, moved = ranked({k: np.concatenate(x) for k, x in zip(COLUMNS, zip(*found))})
            known = moved & ~first
            rows["group"][known] = rows["value"][known] = 0
            kept = first | known
            rows = {k: v[kept] for k, v in rows.items()}
            bucket = np.where(known[kept], rows["tag"] ^ rows["at"], rows["group"] >> 7) % buckets
            rows["group"] = rows["group"].astype(np.int32)
            yield from _dealt(rows, bucket, "bucket", _KINDS | {"group": pa.int32(), "value": pa.int64()}).to_batches()

    return for_python(docs).mapInArrow(each, SEGMENTS)


def _by_text(found: pa.Table, sure: bool) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Starts and counts of the sure or the unsure findings of each text."""
    if not found.num_rows:
        return {}
    rows = _joined(found, [*_KINDS, "sure"])
    own = np.flatnonzero(rows["sure"] == sure)
    own = own[np.lexsort([rows[k][own] for k in ("at", "tag", "doc")])]
    doc, tag, at, count = (rows[k][own] for k in _KINDS)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(doc) | np.diff(tag)) + 1, [len(own)]))
    return {(int(doc[a]), int(tag[a])): (at[a:b], count[a:b]) for a, b in pairwise(edges.tolist()) if b > a}


def _collect_open(texts: DataFrame, findings: DataFrame, width: int, buckets: int) -> DataFrame:
    """The segments of unsure findings, with their bytes."""
    def each(texts: pa.Table, found: pa.Table) -> pa.Table:
        names = ["doc", "tag", "at", "count", "group", "sample", "bytes"]
        noted, out = _by_text(found, sure=False), []
        for some in _texts(texts.select(["doc", "tag", "data"]).to_batches()):
            rows = [(*[np.zeros(0, np.int64)] * 6, np.empty(0, object))]
            for doc, tag, data in some:
                if (doc, tag) not in noted:
                    continue
                for at, count, group, _, sample in segments(data, width):
                    own = np.flatnonzero(np.isin(at, noted[doc, tag][0]))
                    content = np.empty(len(own), object)
                    content[:] = [data[a:b].tobytes() for a, b in zip(at[own], at[own] + count[own] + width - 1)]
                    rows.append((np.full(len(own), doc), np.full(len(own), tag), at[own], count[own],
                                 group[own].view(np.int64), sample[own] - at[own], content))
            rows = {k: np.concatenate(x) for k, x in zip(names, zip(*rows))}
            out.append(_dealt(rows, (rows["group"] >> 7) % buckets, "bucket", _KINDS | {
                "group": pa.int64(), "sample": pa.int32(), "bytes": pa.binary()}))
        return pa.concat_tables(out)

    return texts.groupBy("home").cogroup(findings.groupBy("home")).applyInArrow(each, OPEN_SEGMENTS)


def string_hashes(content: np.ndarray, width: int) -> np.ndarray:
    """Hash of the string of ``width`` bytes at every place, from ever longer ones."""
    hashes, length = _powers()[0][content], 1
    while length < width:
        step = min(length, width - length)
        hashes = _mix(hashes[:-step] * np.uint64(31) + hashes[step:])
        length += step
    return hashes


def repeated_strings(rows: dict[str, np.ndarray], width: int) -> dict[str, np.ndarray]:
    """Runs of strings in open segments that repeat one from another position.

    Equal strings have their sample at the same place, so the strings of one place
    are sorted at a time.  Equal hashes are confirmed byte by byte.
    """
    content = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    windows, hashes = np.lib.stride_tricks.sliding_window_view(content, width), string_hashes(content, width)
    counts = rows["count"].astype(np.int64)
    begins, firsts = (np.cumsum(x) - x for x in (counts + width - 1, counts))
    hit = np.zeros(counts.sum(), bool)
    for place in range(rows["sample"].max() + 1):
        nth = rows["sample"] - place
        own = np.flatnonzero((nth >= 0) & (nth < counts))
        nth, where = nth[own], begins[own] + nth[own]
        part, first, moved = ranked({
            "doc": rows["doc"][own], "tag": rows["tag"][own], "at": rows["at"][own] + nth, "group": rows["group"][own],
            "value": hashes[where], "where": where, "string": firsts[own] + nth})
        origin = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        later = np.flatnonzero(moved & ~first)
        for some in np.array_split(later, len(later) // 10_000 + 1):
            equal = (windows[part["where"][some]] == windows[part["where"][origin[some]]]).all(axis=1)
            hit[part["string"][some[equal]]] = True
    strings = np.flatnonzero(hit)
    segment = np.searchsorted(firsts, strings, side="right") - 1
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(strings) != 1) | (np.diff(segment) != 0)))[:len(strings)])
    segment, string = segment[starts], strings[starts]
    return {"doc": rows["doc"][segment], "tag": rows["tag"][segment], "at": rows["at"][segment] + string - firsts[segment],
            "count": np.diff(starts, append=len(strings))}


def _compare_open(found: DataFrame, width: int, homes: int) -> DataFrame:
    """Report the repeated strings of open segments to the homes of their texts."""
    def each(table: pa.Table) -> pa.Table:
        out = repeated_strings(_joined(table, ["doc", "tag", "at", "count", "group", "sample", "bytes"]), width)
        out["sure"] = np.ones(len(out["at"]), bool)
        return _dealt(out, (out["doc"] ^ out["tag"]) % homes, "home", _KINDS | {"sure": pa.bool_()})

    return found.groupBy("bucket").applyInArrow(each, FINDINGS)


def _compare(found: DataFrame, homes: int) -> DataFrame:
    """Sort each bucket; report repeats (sure) and segments that share only their
    sample with others (not sure) to the home of their text."""
    def each(table: pa.Table) -> pa.Table:
        rows = _joined(table, COLUMNS)
        known = (rows["group"] == 0) & (rows["value"] == 0)
        passed = {k: v[known] for k, v in rows.items()}
        rows, first, moved = ranked({k: v[~known] for k, v in rows.items()})
        sample = np.cumsum(np.concatenate(([True], np.diff(rows["group"]) != 0))[:len(first)]) - 1
        several = (np.bincount(sample, first) > 1)[sample] if len(first) else first
        told = (moved & ~first) | (first & several)
        out = {k: np.concatenate((passed[k], rows[k][told])) for k in _KINDS}
        out["sure"] = np.concatenate((np.ones(known.sum(), bool), ~first[told]))
        return _dealt(out, (out["doc"] ^ out["tag"]) % homes, "home", _KINDS | {"sure": pa.bool_()})

    return found.groupBy("bucket").applyInArrow(each, FINDINGS)


def cut_spans(data: bytes, at: np.ndarray, counts: np.ndarray, width: int) -> tuple[bytes, int, int]:
    """``data`` without the strings that start in the given runs, and how many
    bytes and stretches went."""
    if not len(at):
        return data, 0, 0
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + counts + width - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(np.diff(gone, prepend=False).sum() + gone[-1]) // 2


def _cut(texts: DataFrame, findings: DataFrame, width: int) -> DataFrame:
    """The texts without what the sure findings cover."""
    def each(texts: pa.Table, found: pa.Table) -> pa.Table:
        repeats, none = _by_text(found, sure=True), (np.zeros(0, np.int64),) * 2
        out = []
        for doc, tag, data in zip(*(texts[k].to_pylist() for k in ("doc", "tag", "data"))):
            kept, removed, spans = cut_spans(data, *repeats.get((doc, tag), none), width)
            out.append((kept, len(data), removed, spans))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out) if out else [[]] * len(kinds), kinds)]
        return pa.table([texts["row"], *columns], names=["row", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([texts.schema["row"], *T.StructType.fromDDL(CUT)])
    return texts.groupBy("home").cogroup(findings.groupBy("home")).applyInArrow(each, schema)


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts
    earlier: in a document of smaller doc_id, or before in the same one.

    ``docs`` has doc_id and text; texts count as UTF-8 bytes and strings are
    judged on the input.  Returns all columns but text as the struct ``row``,
    ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.
    Null texts are empty.  Rows equal in doc_id and text are one document and get
    the same result; different texts of one doc_id are ordered by a hash; a null
    doc_id comes first.
    """
    texts = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    total = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    tasks = int(total // BUCKET_BYTES) + 1
    texts = texts.withColumn("tag", F.shiftright(F.xxhash64("data"), 32).cast("int")).withColumn(
        "home", F.pmod(F.col("doc").bitwiseXOR(F.col("tag")), F.lit(tasks)).cast("int"))

    found = stored(_compare(_collect(texts.select("doc", "tag", "data"), width, tasks), tasks), "repeated-segments")
    strings = _compare_open(_collect_open(texts, found, width, tasks), width, tasks)
    return _cut(texts, found.unionByName(strings), width)
