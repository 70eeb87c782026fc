"""Approximate nearest neighbours through robust-pruned directed graphs.

Vectors are dealt over shards, each with a graph of its own.  A greedy search
proposes neighbours for a vector; of these an edge is kept only if no kept
neighbour is clearly nearer to its end, which leaves short and long edges.
Queries run a beam search in every shard.  Equal vectors are one vector there, as
they would drop each other's edges; their ids are put in its place afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.workspace import for_python, stored

#: Vectors in a shard, and queries searched with it at once.
SHARD_ROWS, QUERY_ROWS = 4096, 4096
#: Edges of a vector, and how much nearer a kept neighbour must be to drop an edge.
DEGREE, RELAXED = 32, 1.2
#: Candidates held while building and while searching.
BUILD_BEAM, SEARCH_BEAM = 64, 128
#: Vectors that search in step, and candidates that each follows in a step.
TOGETHER, FOLLOWED = 256, 4


def beam_search(data: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that each query meets, with squared distances."""
    n, rows = len(data), np.arange(len(queries))[:, None]
    norms, own = (data ** 2).sum(axis=1), (queries ** 2).sum(axis=1)[:, None]
    away = lambda ids: norms[ids] + own - 2 * np.einsum("qkd,qd->qk", data[ids], queries)
    seen = np.zeros((len(queries), n + 1), bool)
    ids = np.broadcast_to(np.linspace(0, n - 1, min(n, FOLLOWED), dtype=np.int64), (len(queries), min(n, FOLLOWED)))
    seen[rows, ids] = True
    near, done = away(ids), np.zeros(ids.shape, bool)
    while True:
        turn = np.argsort(np.where(done, np.inf, near), axis=1, kind="stable")[:, :FOLLOWED]
        fresh = ~done[rows, turn]
        if not fresh.any():
            return ids, near
        done[rows, turn] = True
        step = np.where(fresh[:, :, None], edges[ids[rows, turn]], -1).reshape(len(queries), -1)
        step = np.where(seen[rows, step], -1, step)
        step.sort(axis=1)
        step[:, 1:][step[:, 1:] == step[:, :-1]] = -1
        seen[rows, step] = True
        seen[:, -1] = False
        ids = np.concatenate((ids, np.maximum(step, 0)), axis=1)
        near = np.concatenate((near, np.where(step < 0, np.inf, away(np.maximum(step, 0)))), axis=1)
        done = np.concatenate((done, step < 0), axis=1)
        best = np.argsort(near, axis=1, kind="stable")[:, :beam]
        ids, near, done = ids[rows, best], near[rows, best], done[rows, best]


def robust_prune(data: np.ndarray, own: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Choose up to ``DEGREE`` of each row's options (-1: none) as its edges."""
    rows = np.arange(len(own))
    options = np.sort(options, axis=1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    options[options == own[:, None]] = -1
    points = data[options] - data[own][:, None]  # seen from the row, close points keep their distances
    norms = (points ** 2).sum(axis=2)
    near = np.where(options < 0, np.inf, norms)
    between = norms[:, :, None] + norms[:, None] - 2 * points @ points.transpose(0, 2, 1)
    chosen = np.full((len(own), DEGREE), -1)
    for i in range(DEGREE):
        best = near.argmin(axis=1)
        left = np.isfinite(near[rows, best])
        if not left.any():
            break
        chosen[left, i] = options[rows, best][left]
        near[RELAXED ** 2 * between[rows, best] <= near] = np.inf
        near[rows, best] = np.inf
    return chosen


def build_graph(data: np.ndarray) -> np.ndarray:
    """Edges of each vector (-1: none), improved from a random graph.

    All vectors choose their edges first; then each also weighs those that chose it.
    """
    n, random = len(data), np.random.default_rng(0)
    edges = random.integers(0, n, (n, DEGREE))
    order = random.permutation(n)
    for i in range(0, n, TOGETHER):
        own = order[i:i + TOGETHER]
        met, near = beam_search(data, edges, data[own], BUILD_BEAM)
        edges[own] = robust_prune(data, own, np.concatenate((np.where(np.isinf(near), -1, met), edges[own]), axis=1))
    begins, ends = np.repeat(np.arange(n), DEGREE)[edges.ravel() >= 0], edges[edges >= 0]
    turn = np.argsort(ends, kind="stable")
    begins, ends = begins[turn], ends[turn]
    both = edges.copy()
    for i in range(0, n, TOGETHER):
        low, high = np.searchsorted(ends, [i, i + TOGETHER])
        own = np.arange(i, min(n, i + TOGETHER))
        count = np.bincount(ends[low:high] - i, minlength=len(own))
        back = np.full((len(own), count.max(initial=0)), -1)
        back[ends[low:high] - i, np.arange(high - low) - np.repeat(np.cumsum(count) - count, count)] = begins[low:high]
        both[own] = robust_prune(data, own, np.concatenate((edges[own], back), axis=1))
    return both


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    flat = table[name].combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 1))


def usable_vectors(table: DataFrame, dimension: int) -> DataFrame:
    """vec_id and embedding of the rows that can be compared: ``dimension``
    components, all present and finite, and not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dimension) & ~bad
                       & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def usual_dimension(table: DataFrame) -> int:
    """The commonest number of components."""
    sizes = table.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    row = sizes.orderBy(F.desc("count"), "size").first()
    return row["size"] if row else 1


class Index(NamedTuple):
    """``graph`` has a row for each distinct vector: shard, place, vec_id (the smallest),
    vector_key, embedding, edges.  ``members`` has each vec_id of a vector_key and its ``copies``."""

    graph: DataFrame
    members: DataFrame


def build_index(vectors: DataFrame) -> Index:
    """A graph over each shard of the distinct vectors of ``vectors`` (vec_id, embedding)."""
    vectors = vectors.withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0)))  # -0.0 is 0.0
    key = F.concat_ws(" ", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias("vector_key")
    members = stored(vectors.select(key, "vec_id").groupBy("vector_key", "vec_id").agg(F.count("*").alias("copies")),
                     "vector-members")
    shards = max(1, -(-members.select("vector_key").distinct().count() // SHARD_ROWS))

    def each(group: pa.Table) -> pa.Table:
        group = group.sort_by([("vec_id", "ascending"), ("vector_key", "ascending")])
        edges = build_graph(_matrix(group, "embedding").astype(np.float32))
        return group.append_column("place", pa.array(np.arange(len(edges)), pa.int32())).append_column(
            "edges", pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32())))

    rows = vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select(
        "vec_id", key, "embedding", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))
    return Index(stored(for_python(rows).groupBy("shard").applyInArrow(
        each, "vec_id long, vector_key string, embedding array<double>, shard int, place int, edges array<int>"),
        "vector-index"), members)


def search(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Every shard takes the queries (query_id, query) in blocks.  A vector whose
    vec_id is the query's own is passed over.  Returns query_id, rank, vec_id and
    score; ties go to the smaller vec_id.
    """
    shards = index.graph.agg(F.max("shard")).first()[0]
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    shards = F.sequence(F.lit(0), F.lit(shards or 0))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(shards))
    held = index.graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def each(held: pa.Table, asked: pa.Table) -> pa.Table:
        found: Iterator = ()
        if held.num_rows and asked.num_rows:
            held = held.sort_by("place")
            data, edges = _matrix(held, "embedding"), _matrix(held, "edges").astype(np.int64)
            names, keys, small = held["vec_id"].to_numpy(), held["vector_key"].to_pylist(), data.astype(np.float32)
            ids, wanted = asked["query_id"].to_numpy(), _matrix(asked, "query")
            found = []
            for i in range(0, len(ids), TOGETHER):
                own = ids[i:i + TOGETHER]
                met, near = beam_search(small, edges, wanted[i:i + TOGETHER].astype(np.float32), max(SEARCH_BEAM, k + 1))
                for q, places, away, query in zip(own, met, near, wanted[i:i + TOGETHER]):
                    places = places[np.isfinite(away)]
                    score = np.sqrt(((data[places] - query) ** 2).sum(axis=1))
                    best = np.lexsort((names[places], score))[:k + 1]  # one may be the query itself
                    found.extend(zip([int(q)] * len(best), [keys[p] for p in places[best]], score[best].tolist()))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*found) if found else ((), (), ()),
                                    (pa.int64(), pa.string(), pa.float64()))], names=["query_id", "vector_key", "score"])

    key = ["shard", "block"]
    found = for_python(held).groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        each, "query_id long, vector_key string, score double")
    place = F.row_number().over(Window.partitionBy("vector_key").orderBy("vec_id"))
    members = index.members.withColumn("place", place).where(F.col("place") <= k + 1)
    every = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k)).cast("int")))
    found = found.join(members, "vector_key").where("vec_id <> query_id").select("query_id", "vec_id", "score", every)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
