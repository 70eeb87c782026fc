"""Global ordering and one-pass sketches checked against brute force."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators.sketches import heavy_hitters
from starmart.plans import reports
from starmart.plans.star import Star
from golden import golden_star, schema


def date_rows(seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2019, 12, 30, 22, 0, 0)
    uuids = [f"u{i:03d}" for i in range(60)] + [None]
    rows = []
    for _ in range(n):
        t = base + dt.timedelta(seconds=rnd.choice([0, 1, 59, 3600, 7200, 86399, 86400,
                                                    rnd.randrange(0, 3 * 86400 * 400)]))
        rows.append((rnd.choice(uuids), str(t.year), str(t.month), str(t.day),
                     t.strftime("%H:%M:%S"), "Morning"))
    # identical copies, a tie group and rows without a valid instant
    rows += [rows[0]] * 5 + [rows[1]] * 2
    rows += [("bad", "2021", "2", "30", "10:00:00", "Morning"),
             ("bad2", "2021", "x", "3", "10:00:00", "Morning")]
    return rows


def brute_force(rows):
    inst = []
    for u, y, m, d, t, _ in rows:
        try:
            h, mi, s = (int(x) for x in t.split(":"))
            inst.append((dt.datetime(int(y), int(m), int(d), h, mi, s), u))
        except ValueError:
            continue
    inst.sort(key=lambda r: (r[0], r[1] is None, r[1] or ""))
    out = []
    prev = None
    for ts, u in inst:
        gap = None if prev is None else int((ts - prev).total_seconds() * 1000)
        out.append((u, ts, prev, gap))
        prev = ts
    return out, inst


def star_with_dates(spark, rows):
    g = golden_star(spark)
    return Star.from_tables({**g.tables(),
                             "dim_date_times": spark.createDataFrame(rows, schema("dim_date_times"))})


@pytest.mark.parametrize("seed", [1, 2])
def test_sale_gaps_per_sale_matches_a_global_sort(spark, seed):
    rows = date_rows(seed)
    star = star_with_dates(spark, rows)
    got = Counter(tuple(r) for r in reports.sale_gaps_per_sale(star).collect())
    want, _ = brute_force(rows)
    assert got == Counter(want)


@pytest.mark.parametrize("partitions", [1, 7])
def test_sales_gap_by_year_matches_brute_force(spark, partitions):
    rows = date_rows(3)
    df = spark.createDataFrame(rows, schema("dim_date_times")).repartition(partitions)
    star = Star.from_tables({**golden_star(spark).tables(), "dim_date_times": df})
    got = {r.year: r.mean_gap_ms for r in reports.sales_gap_by_year_all(star).collect()}
    want_rows, _ = brute_force(rows)
    per_year = {}
    for _, ts, prev, gap in want_rows:
        if gap is not None:
            per_year.setdefault(str(ts.year), []).append(gap)
    years = {str(ts.year) for _, ts, _, _ in want_rows}
    want = {y: (sum(per_year[y]) // len(per_year[y]) if y in per_year else None) for y in years}
    assert got == want


def test_heavy_hitters_membership_and_error(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(20000):
        k = rnd.choice(["hot"] * 30 + ["warm"] * 3 + [f"k{rnd.randrange(3000)}"] * 67)
        rows.append((k, rnd.randint(1, 9)))
    rows += [(None, 5)] * 50
    df = spark.createDataFrame(rows, "k string, q long").repartition(6)
    got = {r.k: r.est_units for r in heavy_hitters(df, "k", "q", 0.01).collect()}
    exact = Counter()
    for k, q in rows:
        if k is not None:
            exact[k] += q
    total = sum(exact.values())
    for k, units in exact.items():
        if units >= 0.01 * total:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.01 * total and est == exact[k]


def test_hot_instant_holding_a_third_of_the_rows(spark):
    """One instant (and one uuid) holds a third of all rows."""
    rows = date_rows(11, n=300)
    hot = ("hot", "2020", "6", "1", "12:00:00", "Midday")
    rows += [hot] * 150 + [("h2", "2020", "6", "1", "12:00:00", "Midday")] * 10
    star = star_with_dates(spark, rows)
    got = Counter(tuple(r) for r in reports.sale_gaps_per_sale(star).collect())
    want, _ = brute_force(rows)
    assert got == Counter(want)
