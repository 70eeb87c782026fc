"""Documents, calls and weights that must not be lost silently; all made up for the tests."""

import json
import time

import pyarrow.parquet as pq
import pytest

from starmart import functions as sf
from starmart.sources import connectors


def test_row_with_more_cells_than_the_table_is_reported(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a,b,c,d\n1,2,3,4,5,6\n")
    with pytest.raises(Exception, match="page 1: a row has 6 cells"):
        connectors.scan_document_tables(spark, str(tmp_path)).collect()


def test_lost_calls_are_retried_and_a_silent_id_fails_the_job(spark, tmp_path):
    def lost(store_id):
        raise TimeoutError("no answer")

    calls = connectors.scan_rest_by_id(spark, 2, lost, num_partitions=1, retries=2, backoff_seconds=0.0)
    assert calls.count() == 6
    with pytest.raises(RuntimeError, match="no answer for store ids"):
        connectors.fetch_store_details(spark, 1, lost, str(tmp_path / "log"), num_partitions=1, retries=0)


def test_columns_of_lists(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps({"year": ["2020", "2021"], "month": ["1", None], "date_uuid": ["x", "y"]}))
    rows = connectors.scan_columnar_json(spark, str(tmp_path), "columns").orderBy("year").collect()
    assert [(r.year, r.month, r.date_uuid) for r in rows] == [("2020", "1", "x"), ("2021", None, "y")]


@pytest.mark.parametrize("text, kilograms", [
    ("1.23456789kg", 1.23456789), ("0.0000001kg", 1e-7), ("123456789012345kg", 123456789012345.0), ("0.0001g", 1e-7)])
def test_weights_keep_every_digit(spark, text, kilograms):
    frame = spark.createDataFrame([(text,)], "w string").select(sf.weight_to_kg("w").alias("kg"))
    assert frame.first().kg == kilograms


@pytest.mark.parametrize("text, kilograms", [
    ("2 x 1.2345678g", 0.0024691356), ("0.0000004 x 5000000g", 0.002), ("3 x 0.0000000001ml", 3e-13),
    ("10000000000 x 2g", 2e7), ("6 x 200g .", 1.2), ("16oz", 0.454), ("2 x 3oz", None)])
def test_packs_keep_every_digit(spark, text, kilograms):
    frame = spark.createDataFrame([(text,)], "w string").select(sf.weight_to_kg("w").alias("kg"))
    assert frame.first().kg == (pytest.approx(kilograms, rel=1e-15) if kilograms else None)


def test_a_stopped_fetch_goes_on_with_unanswered_ids(spark, tmp_path):
    log, asked = str(tmp_path / "log"), tmp_path / "asked"
    asked.mkdir()

    class Stopped(BaseException):
        """Ends a task before it could write its calls."""

    def api(run, stops):
        def fetch(store_id):
            if stops and store_id % 4 == 3:
                # Not before another task has stored its calls.
                until = time.time() + 60
                while time.time() < until and not any(pq.read_metadata(f).num_rows for f in (tmp_path / "log").glob("part-*")):
                    time.sleep(0.1)
                raise Stopped
            name = asked / f"{run}-{store_id}"
            first = not name.exists()
            with name.open("a") as file:
                file.write("x")
            if store_id % 5 == 0 and first:
                return 503, "{}"
            return (404, "{}") if store_id == 6 else (200, json.dumps({"store_code": f"ST-{store_id}"}))
        return fetch

    with pytest.raises(Exception, match="Stopped"):
        connectors.fetch_store_details(spark, 40, api("first", True), log, num_partitions=40, backoff_seconds=0.0)
    kept = {r.store_id for r in spark.read.parquet(log).where("status_code <> 503").collect()}
    assert kept and all(i % 4 != 3 for i in kept)
    got = connectors.fetched_stores(
        connectors.fetch_store_details(spark, 40, api("second", False), log, num_partitions=4, backoff_seconds=0.0))
    assert {int(f.name.split("-")[1]) for f in asked.glob("second-*")} == set(range(40)) - kept
    rows = {r.store_id: (r.found, r.store_code, r.final_answers) for r in got.collect()}
    assert rows == {i: (i != 6, None if i == 6 else f"ST-{i}", 1) for i in range(40)}
    again = connectors.fetched_stores(connectors.fetch_store_details(spark, 40, api("third", False), log))
    assert not list(asked.glob("third-*")) and {r.store_id: tuple(r)[1:] for r in again.collect()} == rows


def test_undecodable_document_is_named(spark, tmp_path):
    (tmp_path / "good.json").write_text(json.dumps({"title": "A/b", "pages": [{"page": 3, "rows": [["", None, " x\t", "y"]]}]}))
    rows = connectors.scan_document_tables(spark, str(tmp_path), connectors.json_pages, title=connectors.json_title)
    assert [tuple(r) for r in rows.collect()] == [("", None, " x\t", "y", "A/b", 3)]
    (tmp_path / "broken.json").write_text('{"title": "c", "pages": [')
    with pytest.raises(Exception, match="broken.json can't be decoded"):
        rows = connectors.scan_document_tables(spark, str(tmp_path), connectors.json_pages, title=connectors.json_title)
        rows.collect()


def test_product_files_keep_text_and_report_long_records(spark, tmp_path):
    names = ["product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid", "removed", "product_code"]
    odd = ' a\r\nb\rc\nd\\ "e", '
    (tmp_path / "a.csv").write_bytes((",".join(["", *names]) + '\n7,"' + odd.replace('"', '""') + '",£1,nan,,007\n').encode())
    (tmp_path / "b.csv").write_bytes((",".join(["EAN", "", "removed"]) + "\r\n08,,N/A\r\n").encode())
    got = {r.row_no: tuple(r)[1:] for r in connectors.scan_product_files(spark, str(tmp_path)).collect()}
    assert got == {"7": (odd, "£1", None, None, "007", None, None, None, None), "": (None,) * 4 + ("08",) + (None,) * 4}
    (tmp_path / "c.csv").write_text("EAN,\n1,2,3\n")
    with pytest.raises(Exception, match="c.csv can't be read: the record in line 2 has 3 fields, not 2"):
        connectors.scan_product_files(spark, str(tmp_path)).collect()
