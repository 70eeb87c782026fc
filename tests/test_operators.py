"""Generic transforms and analytic building blocks on rows built here
(all values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import analytics as an
from starmart.operators import transforms as tr
from starmart import functions as sf


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("b", None, "y"), (None, 3, "N/A")],
        "k string, v int, s string")


def test_drop_rename_cast(df):
    with pytest.raises(ValueError):
        tr.drop_columns(df, ["nope"])
    assert tr.drop_columns(df, ["s"]).columns == ["k", "v"]
    assert tr.rename_columns(df, {"k": "key"}).columns == ["key", "v", "s"]
    with pytest.raises(ValueError):
        tr.cast_columns(df, "varchar2", ["v"])
    assert dict(tr.cast_columns(df, "bigint", ["v"]).dtypes)["v"] == "bigint"


def test_filters_and_dedupe(df):
    assert tr.keep_allowed(df, "k", ["a"]).count() == 2
    assert tr.drop_incomplete(df).count() == 2
    assert tr.dedupe_rows(df).count() == 3
    assert [r.s for r in tr.null_where(df, "s", F.col("k") == "a").collect()] == \
        [None, None, "y", "N/A"]
    assert [r.k for r in tr.remap_values(df, "k", {"a": "A"}).collect()] == ["A", "A", "b", None]
    assert [r[0] for r in df.select(sf.null_sentinels("s")).collect()] == ["x", "x", "y", None]


def test_union_by_name(spark, df):
    other = spark.createDataFrame([("c", "z")], "k string, s string")
    out = tr.union_by_name([df, other])
    assert out.count() == 5 and out.where(F.col("k") == "c").first().v is None


def test_aggregates_and_sort(df):
    counts = {r.k: r["count"] for r in an.count_by(df, "k").collect()}
    assert counts == {"a": 2, "b": 1, None: 1}
    sums = an.sort_by(an.sum_by(df, ["k"], "v", "total"), "total", keys=["k"]).collect()
    assert [(r.k, r.total) for r in sums] == [("b", None), (None, 3), ("a", 2)]
    m = an.measures_by_expression(df, sf.sales_channel("k"), "ch", "n", "v", "units").collect()
    assert [(r.ch, r.n, r.units) for r in m] == [("Offline", 4, 5)]
    assert an.max_lengths(df, ["k", "s"]).first().asDict() == {"k": 1, "s": 3}


def test_mean_interval_and_time_between(spark):
    t0 = dt.datetime(2021, 1, 1)
    rows = [("y", t0, t0 + dt.timedelta(seconds=1)), ("y", t0, t0 + dt.timedelta(seconds=2))]
    df = spark.createDataFrame(rows, "k string, a timestamp_ntz, b timestamp_ntz")
    r = an.mean_interval_by(df, "k", "a", "b").first()
    assert r.mean_interval == dt.timedelta(seconds=1.5)
    assert [x[0] for x in df.select(sf.time_between("a", "b")).collect()] == [1000, 2000]


def test_star_and_filtered_join(spark):
    fact = spark.createDataFrame([("s1", "p1", 2), ("s2", "p1", 1), (None, "p1", 5)],
                                 "store string, product string, q int")
    stores = spark.createDataFrame([("s1", "DE"), ("s2", "GB")], "store string, cc string")
    products = spark.createDataFrame([("p1", 3)], "product string, price int")
    assert an.star_join(fact, (stores, "store"), (products, "product")).count() == 2
    assert an.filtered_join(fact, stores, "store", F.col("cc") == "DE").count() == 1


def test_left_join_keeps_rows_with_null_keys(spark):
    from starmart.operators.transforms import left_join

    left = spark.createDataFrame([(None, i) for i in range(50)] + [("a", 1), ("b", 2), ("a", 1)], "k string, v int")
    right = spark.createDataFrame([("a", 7), ("a", 8), (None, 9)], "k string, w int")
    plain = left.join(right, "k", "left")
    got = left_join(left, right, "k")
    assert got.columns == plain.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
