"""Refreshing a warehouse gives the tables of a build over all raw rows together."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import quality
from starmart.plans import warehouse as wh
from starmart.plans.star import Star
from starmart.schema import RAW_SCHEMAS, SOURCE_OF, TABLE_ORDER
from starmart.sources.raw import raw_path, read_raw
from rawdata import USER, write_sources


def write_delivery(spark, source, target, keep):
    """The rows of ``source`` that ``keep`` picks by their place."""
    for name in SOURCE_OF.values():
        rows = read_raw(spark, source, name).coalesce(1).withColumn("place", F.monotonically_increasing_id())
        rows.where(keep).drop("place").coalesce(1).write.parquet(raw_path(target, name))
    return target


def contents(star):
    return {t: Counter(tuple(r) for r in star.table(t).collect()) for t in TABLE_ORDER}


@pytest.mark.parametrize("tables, late", [("sf0.001", "place % 3 = 1"), ("odd", "place >= 7"), ("odd", "place < 4")])
def test_versions_equal_a_build_over_all_rows(spark, scratch, data_dir, tables, late):
    source, root = f"{data_dir}/{tables}", f"{scratch}/wh"
    first = write_delivery(spark, source, f"{scratch}/first", f"not ({late})")
    second = write_delivery(spark, source, f"{scratch}/second", late)
    wh.build_warehouse(spark, first, root)
    w = wh.Warehouse.at(spark, root)
    base = w.latest_version()
    before = contents(w.star_of_run(base))
    summary = {r.table_name: tuple(r)[1:] for r in wh.refresh_warehouse_incrementally(spark, second, root).collect()}

    version = w.latest_version()
    after, whole = contents(w.star_of_run(version)), Star.from_sources(spark, source)
    assert version != base and after == contents(whole)
    for t in TABLE_ORDER:
        old, new = before[t], after[t]
        assert summary[t] == (old.total(), (new - old).total(), (old - new).total(), new.total())
    assert w.audit(version).collect() == quality.constraint_audit(whole).collect()
    widths = {r.column_name: r.max_length for r in quality.fit_varchar_widths(whole).collect()}
    assert w.declared_widths(version) == widths

    for delivery in (second, write_delivery(spark, second, f"{scratch}/copy", "true"), first):
        again = wh.refresh_warehouse_incrementally(spark, delivery, root).collect()
        assert all(r.rows_added == r.rows_removed == 0 and r.rows_before == r.rows_after == after[r.table_name].total() for r in again)
    assert w.latest_version() == version and w.runs().count() == 2


def test_reads_no_earlier_raw_row_and_resumes(spark, scratch, monkeypatch):
    """The raw tables of the first delivery are gone when the second arrives, and its load stops once."""
    root, w = f"{scratch}/wh", wh.Warehouse.at(spark, f"{scratch}/wh")
    wh.build_warehouse(spark, write_sources(spark, f"{scratch}/first"), root)
    published = w.current_run()
    second = write_delivery(spark, f"{scratch}/first", f"{scratch}/second", "false")
    later = spark.createDataFrame([(2, 2, None, None, None, USER, None, "ST-9", "P-1", None, 3)], RAW_SCHEMAS["legacy_orders"])
    later.write.mode("append").parquet(raw_path(second, "legacy_orders"))

    def read_second_only(spark, source_dir, name):
        assert source_dir == second
        return read_raw(spark, source_dir, name)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(wh, "read_raw", read_second_only)
    with monkeypatch.context() as m:
        m.setattr(wh.Warehouse, "audited", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.refresh_warehouse_incrementally(spark, second, root)
    assert w.latest_version() == published
    got = {r.table_name: tuple(r)[1:] for r in wh.refresh_warehouse_incrementally(spark, second, root).collect()}
    assert got["orders_table"] == (2, 1, 0, 3) and got["dim_users"] == (1, 0, 0, 1)
    assert w.runs().count() == 2
    broken = {r.constraint_name for r in w.audit(w.latest_version()).where("violation_count > 0").collect()}
    assert broken == {"fk_orders_table_store_code"} and w.current_run() == published


def test_needs_a_version(spark, scratch):
    with pytest.raises(RuntimeError, match="build one first"):
        wh.refresh_warehouse_incrementally(spark, scratch, f"{scratch}/none")
