"""SimHash near-duplicates through an inverted index on fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.workspace import for_python, join_counted, stored

SEED = 42
#: Shingles hashed at once, so that a very long text needs no more memory.
SLICE = 1 << 16
#: Postings with more fingerprints are linked through shared one-bit neighbours.
PAIRED = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count
    each time, and a text of fewer words is one shingle.  A bit is set if it is
    set in more than half of the hashes.  Without words the result is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[-n:].tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, SLICE):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[i:i + SLICE], ends[i:i + SLICE])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint of each row of ``docs`` (doc_id, text)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return for_python(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        each, "doc_id long, fingerprint long")


def _postings(prints: DataFrame, distance: int) -> DataFrame:
    """Index each fingerprint under several sets of byte positions.

    The 8 bytes form ``distance + 2`` runs.  Fingerprints with at most
    ``distance`` differing bits agree in at least two runs, so each such pair
    meets under one pair of runs.
    """
    runs = np.array_split(np.arange(8), distance + 2)
    masks = [int.from_bytes(bytes(255 if i in {*a, *b} else 0 for i in range(8)), "big", signed=True)
             for a, b in combinations(runs, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(masks)])
    return prints.select("first_id", "fingerprint", F.explode(keys).alias("key")).select("first_id", "fingerprint", "key.*")


def _equal_bytes(differing: Column) -> Column:
    """How many positional bytes two fingerprints share, from their XOR."""
    return sum((F.shiftright(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has distinct ``fingerprint`` values and a ``first_id`` for each.
    Postings of up to ``PAIRED`` fingerprints are paired: pairs must share the
    least number of bytes that the distance leaves, then the bits are compared.
    Fuller postings would make too many pairs.  There each fingerprint is listed
    under itself and its neighbours at half the distance; those that meet are
    linked to the first of them, which connects exactly the same fingerprints.
    """
    if distance not in (1, 2):
        raise ValueError("fuller postings are linked through one-bit neighbours: distance must be 1 or 2")
    postings = _postings(prints, distance)
    shared = stored(postings.groupBy("place", "bytes").agg(F.count("*").alias("n")).where("n > 1"), "shared-bytes")
    met = stored(join_counted(postings, shared, ["place", "bytes"], "first_id"), "postings")

    few = met.where(F.col("n") <= PAIRED)
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    pairs = (few.select("place", "bytes", F.col("first_id").alias("a"), "fingerprint")
             .join(few.select("place", "bytes", F.col("first_id").alias("b"), F.col("fingerprint").alias("other")),
                   ["place", "bytes"])
             .where("a < b").where(_equal_bytes(differing) >= 8 - distance).where(F.bit_count(differing) <= distance)
             .select("a", "b"))

    flips = [F.col("fingerprint")] + [
        F.col("fingerprint").bitwiseXOR(F.lit((1 << i) - (1 << 64 if i == 63 else 0))) for i in range(64)]
    many = met.where(F.col("n") > PAIRED).select("first_id", "fingerprint").distinct()
    near = many.select("first_id", "fingerprint", F.explode(F.array(*flips)).alias("near"))
    hub = F.struct("first_id", "fingerprint")
    if distance == 1:  # two neighbours of one print can be two bits apart
        hub = F.when(F.col("near") == F.col("fingerprint"), hub)
    hubs = stored(near.groupBy("near").agg(F.count("*").alias("n"), F.min(hub).alias("hub")).where("n > 1"), "hubs")
    stars = (join_counted(near, hubs, ["near"], "first_id").where(F.col("first_id") != F.col("hub.first_id"))
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub.fingerprint"))) <= distance)
             .select(F.col("hub.first_id").alias("a"), F.col("first_id").alias("b")))
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group the texts whose SimHash fingerprints are linked, directly or in steps.

    Returns doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest doc_id reachable.  Null, empty and blank texts have fingerprint 0
    and are linked like any others.  Rows with equal doc_id each get their own
    row; a null doc_id never names a component unless the group has no other id.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
                    "distinct-fingerprints")
    named = groups.where("first_id is not null")
    found = components(near_links(named.select("first_id", "fingerprint"), distance))
    groups = stored(groups.join(found, groups["first_id"] == found["node"], "left").select(
        "fingerprint", "n", F.coalesce("component", "first_id").alias("component_id")), "components")
    return join_counted(prints, groups, ["fingerprint"], "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
