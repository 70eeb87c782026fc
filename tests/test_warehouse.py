"""Versioned builds: publication gate, reruns and restarts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import warehouse as wh
from starmart.schema import TABLE_ORDER
from rawdata import write_sources


def table_rows(w, run_id):
    return {t: Counter(tuple(r) for r in w.table(run_id, t).collect()) for t in TABLE_ORDER}


def test_clean_build_publishes_and_failed_audit_keeps_it(spark, scratch):
    clean = write_sources(spark, f"{scratch}/clean")
    dirty = write_sources(spark, f"{scratch}/dirty", dirty=True)
    root = f"{scratch}/wh"
    audit = wh.build_warehouse(spark, clean, root)
    assert audit.count() == 10
    assert audit.agg(F.sum("violation_count")).first()[0] == 0
    w = wh.Warehouse.at(spark, root)
    first = w.current_run()
    assert first is not None
    bad = {r.constraint_name: r.violation_count for r in wh.build_warehouse(spark, dirty, root).collect()}
    assert bad["pk_date_uuid"] == 2
    assert w.current_run() == first
    assert w.star().orders_table.count() == 2
    rejects = w.rejects(first).count()
    assert rejects == 0
    yields = {r.table_name: (r.rows_in, r.rows_rejected, r.rows_written)
              for r in w.cleaning_yield(first).collect()}
    assert yields["dim_store_details"] == (2, 0, 2)
    assert yields["orders_table"] == (2, 0, 2)
    assert w.declared_widths(first) == {"card_number": 16, "store_code": 4, "product_code": 3}


def test_rerun_writes_equal_tables(spark, scratch):
    src = write_sources(spark, f"{scratch}/src")
    root = f"{scratch}/wh"
    a1 = sorted(tuple(r) for r in wh.build_warehouse(spark, src, root).collect())
    w = wh.Warehouse.at(spark, root)
    run1 = w.current_run()
    a2 = sorted(tuple(r) for r in wh.build_warehouse(spark, src, root).collect())
    run2 = w.current_run()
    assert run1 != run2 and a1 == a2
    assert table_rows(w, run1) == table_rows(w, run2)


def test_resume_finishes_only_unfinished_tables(spark, scratch):
    src = write_sources(spark, f"{scratch}/src")
    root = f"{scratch}/wh"
    w = wh.Warehouse.at(spark, root)
    run = w.start_run(src)
    done = {t: w.write_table(run, src, t)["attempt"] for t in TABLE_ORDER[:2]}
    # A write that stopped half-way: files in an attempt folder, no commit.
    spark.range(3).write.parquet(f"{root}/runs/{run}/tables/{TABLE_ORDER[2]}/attempt=broken")
    audit = sorted(tuple(r) for r in wh.resume_warehouse_build(spark, src, root).collect())
    commits = w.commits(run)
    assert {t: commits[t]["attempt"] for t in TABLE_ORDER[:2]} == done
    assert commits[TABLE_ORDER[2]]["attempt"] != "broken"
    assert w.current_run() == run
    fresh = wh.Warehouse.at(spark, f"{scratch}/other")
    full = sorted(tuple(r) for r in wh.build_warehouse(spark, src, f"{scratch}/other").collect())
    assert audit == full
    assert table_rows(w, run) == table_rows(fresh, fresh.current_run())
    again = sorted(tuple(r) for r in wh.resume_warehouse_build(spark, src, root).collect())
    assert again == audit and w.commits(run) == commits


@pytest.mark.parametrize("step", ["audit", "publish_if_clean"])
def test_build_stopped_after_its_writes_is_published_by_the_restart(spark, scratch, monkeypatch, step):
    src = write_sources(spark, f"{scratch}/src")
    root = f"{scratch}/wh"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        if step == "audit":
            m.setattr(wh.quality, "key_counts", stop)
        else:
            m.setattr(wh.Warehouse, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.build_warehouse(spark, src, root)
    w = wh.Warehouse.at(spark, root)
    assert w.current_run() is None
    audit = wh.resume_warehouse_build(spark, src, root)
    assert audit.count() == 10 and w.current_run() is not None
    assert w.runs().count() == 1


def test_single_load_replaces_the_table_and_declares_widths(spark, scratch):
    w = wh.Warehouse.at(spark, f"{scratch}/wh")
    clean = write_sources(spark, f"{scratch}/clean")
    dirty = write_sources(spark, f"{scratch}/dirty", dirty=True)
    written = w.replace_table(clean, "orders_table")
    assert written.schema["card_number"].metadata == {"declared_length": 16}
    assert written.count() == w.loaded_table("orders_table").count() == 2
    again = sorted(map(tuple, w.replace_table(dirty, "dim_date_times").collect()))
    assert sorted(map(tuple, w.loaded_table("dim_date_times").collect())) == again
    w.replace_table(clean, "dim_date_times")
    assert w.loaded_table("dim_date_times").count() < len(again)
