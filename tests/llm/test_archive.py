import base64
import hashlib
import re

from starmart.llm.archive import read_archive, record_bytes, write_archive
from starmart.llm.workspace import new_folder

PAGES = "page_id long, url string, html string, digest string, n string"


def test_round_trip(spark):
    copies = [(i, f"http://a.example/{i}", "<p>same</p>") for i in range(40)]
    pages = [*copies, (50, None, None), (51, "http://b.example/\r\nX: y", ""), (52, "u", "é" * 50_000), (53, "u", "one"), (53, "u", "one"),
             (None, "u", "<p>same</p>"), (None, "u", "two")]
    folder = new_folder(spark, "test")
    write_archive(spark.createDataFrame([(*p, "x", "y") for p in pages], PAGES), folder)
    got = read_archive(spark, folder).withColumn("record", record_bytes()).collect()
    assert spark.read.parquet(f"{folder}/payloads").count() == 5
    assert sorted(((r.page_id, r.url, r.payload.decode()) for r in got), key=str) == sorted(((p[0], p[1], p[2] or "") for p in pages), key=str)
    last = {(h or ""): max((p[0] for p in pages if (p[2] or "") == (h or "") and p[0] is not None), default=None) for *_, h in pages}
    for r in got:
        first = last[r.payload.decode()]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode() and r.payload_bytes == len(r.payload)
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert block == (bytes(r.payload) if r.record_type == "response" else b"") + b"\r\n\r\n"
        assert f"sha1:{r.payload_digest}".encode() in head and b"\r\nX:" not in head


def test_short_payloads_stay_whole_and_no_rows(spark):
    folder = new_folder(spark, "test")
    write_archive(spark.createDataFrame([(i, "u", "x", "", "") for i in range(3)], PAGES), folder, least_bytes=2)
    assert read_archive(spark, folder).where("record_type = 'response'").count() == 3
    folder = new_folder(spark, "test")
    write_archive(spark.createDataFrame([], PAGES), folder)
    assert read_archive(spark, folder).count() == 0


def test_types_come_from_dated_headers(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.org/", "x"), (2, "http://b.org/", "x")], "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "warc"))
    assert not {"record_type", "refers_to"} & set(spark.read.parquet(str(tmp_path / "warc/headers")).columns)
    got = read_archive(spark, str(tmp_path / "warc")).orderBy("page_id").collect()
    assert [(r.record_type, r.refers_to) for r in got] == [("revisit", 2), ("response", None)]
    assert all(re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.header) for r in got)
