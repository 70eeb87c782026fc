"""Approximate jobs against exact answers, within their stated error bounds."""

from collections import defaultdict

import duckdb
import pytest

from starmart import jobs
from starmart.plans.loads import with_star

RAW = ["legacy_users", "card_document_rows", "store_responses", "product_listing",
       "legacy_orders", "sale_times"]


@pytest.fixture(scope="module")
def sample(data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_distinct_buyers_within_five_percent(spark, sample):
    folder, con = sample
    exact = {(y, m): (n, d) for y, m, n, d in con.execute(with_star(
        "SELECT d.year, d.month, count(*), count(DISTINCT o.user_uuid) FROM orders_table o "
        "JOIN dim_date_times d ON o.date_uuid = d.date_uuid GROUP BY ALL")).fetchall()}
    got = {(r.year, r.month): (r.order_rows, r.approx_buyers)
           for r in jobs.approx_distinct_buyers_by_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, est) in got.items():
        assert rows == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1]


def test_distinct_products_within_five_percent(spark, sample):
    folder, con = sample
    exact = {s: (n, d) for s, n, d in con.execute(with_star(
        "SELECT store_code, count(*), count(DISTINCT product_code) FROM orders_table "
        "GROUP BY ALL")).fetchall()}
    got = {r.store_code: (r.order_rows, r.approx_products)
           for r in jobs.approx_distinct_products_by_store(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, est) in got.items():
        assert rows == exact[k][0] and abs(est - exact[k][1]) <= 0.05 * exact[k][1]


def within_rank(values, v, p):
    """Some position of v in the sorted values lies within 1% of n of p*n."""
    n = len(values)
    positions = [i for i, x in enumerate(sorted(values), start=1) if x == v]
    return any(abs(i - p * n) <= 0.01 * n + 1 for i in positions)


def test_quantity_quantiles_within_one_percent_rank(spark, sample):
    folder, con = sample
    groups = defaultdict(list)
    for t, q in con.execute(with_star(
            "SELECT s.store_type, o.product_quantity FROM orders_table o "
            "JOIN dim_store_details s ON o.store_code = s.store_code")).fetchall():
        groups[t].append(q)
    for r in jobs.approx_quantity_quantiles_by_store_type(spark, folder).collect():
        values = groups[r.store_type]
        assert r.order_rows == len(values)
        assert within_rank(values, r.q50, 0.5) and within_rank(values, r.q95, 0.95)


def test_line_revenue_quantiles_within_one_percent_rank(spark, sample):
    folder, con = sample
    groups = defaultdict(list)
    for c, rev in con.execute(with_star(
            "SELECT p.category, o.product_quantity * p.price_gbp FROM orders_table o "
            "JOIN dim_products p ON o.product_code = p.product_code "
            "WHERE p.price_gbp IS NOT NULL AND o.product_quantity IS NOT NULL")).fetchall():
        groups[c].append(rev)
    for r in jobs.approx_line_revenue_quantiles_by_category(spark, folder).collect():
        values = groups[r.category]
        assert r.lines == len(values)
        for v, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75), (r.q99, 0.99)):
            assert within_rank(values, v, p)


def test_top_products_membership_and_estimates(spark, sample):
    folder, con = sample
    exact = dict(con.execute(with_star(
        "SELECT product_code, sum(product_quantity) FROM orders_table "
        "WHERE product_code IS NOT NULL GROUP BY ALL")).fetchall())
    total = sum(exact.values())
    got = {r.product_code: r.est_units for r in jobs.approx_top_products_by_units(spark, folder).collect()}
    for code, units in exact.items():
        if units >= 0.01 * total:
            assert code in got
    for code, est in got.items():
        assert exact[code] >= 0.009 * total
        assert abs(est - exact[code]) <= 0.001 * total
