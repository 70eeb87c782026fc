import zlib
from collections import Counter

from starmart.llm.sharding import shard_records


def test_places_sizes_and_growth(documents):
    rows = shard_records(documents, "doc_id", "text", [1.0] * 4).collect()
    text = {(r.doc_id, zlib.crc32((r.text or "").encode())): r.text or "" for r in documents.collect()}
    assert len(rows) == documents.count()
    for r in rows:
        t = text[r.doc_id, r.text_crc32]
        assert r["size"] == len(t.encode()) + 1 and r.law == "key"
        assert r.grown_shard in (r.shard, 4)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_weights_steer_shares_and_few_rows_move(spark):
    keys = spark.range(30_000).selectExpr("id as doc_id", "'' as text")
    rows = shard_records(keys, "doc_id", "text", [1.0, 2.0, 3.0]).groupBy("shard").count().collect()
    assert {r.shard: round(r["count"] / 5000) for r in rows} == {0: 1, 1: 2, 2: 3}
    moved = shard_records(keys, "doc_id", "text", [1.0] * 9).where("grown_shard <> shard")
    assert 2600 < moved.count() < 3400


def test_no_rows(no_documents):
    assert shard_records(no_documents, "doc_id", "text", [1.0] * 16).count() == 0
