"""Customer, store, price and forecast jobs on rows made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from starmart.operators.analytics import running_max_before
from starmart.operators.graph import linked_groups
from starmart.plans import customers, forecast, insights, places, prices
from starmart.plans.star import Star
from starmart.schema import RAW_SCHEMAS
from starmart.sources.connectors import document_rows, scan_json_documents
from golden import golden_star, schema


def star_with(spark, **tables):
    whole = golden_star(spark).tables()
    return Star.from_tables(whole | {t: spark.createDataFrame(rows, schema(t)) for t, rows in tables.items()})


def test_long_chains_and_large_groups_are_linked(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)]
    star = [("a", f"leaf{i}") for i in range(300)]
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(chain + star + [("z", "z")], "a string, b string")).collect()}
    assert {got[f"n{i:03}"] for i in range(61)} == {"n000"}
    assert {got[f"leaf{i}"] for i in range(300)} == {"a"}
    assert "z" not in got


def test_nearest_store_crosses_the_date_line_and_skips_its_own_code(spark):
    def store(code, lat, lon):
        return (code, "Local", None, "X", "DE", "Europe", lon, lat, 1, None)
    rows = [store("A", 0.0, 179.9), store("B", 0.0, -179.9), store("C", 0.0, 170.0), store("A", 0.0, 179.8),
            store("D", 60.0, 10.0), store("E", 60.0, 10.0), store("F", None, 10.0), store("G", -90.0, 0.0)]
    got = {(r.store_code, r.nearest_store_code, r.distance_km and round(r.distance_km, 1))
           for r in places.nearest_store(star_with(spark, dim_store_details=rows)).collect()}
    assert got == {("A", "B", 22.2), ("A", "B", 33.4), ("B", "A", 22.2), ("C", "A", 1089.7), ("D", "E", 0.0),
                   ("E", "D", 0.0), ("G", "A", 10007.5)}


def test_a_single_store_has_no_neighbour(spark):
    rows = [("A", "Local", None, "X", "DE", "Europe", 1.0, 2.0, 1, None)] * 2
    got = places.nearest_store(star_with(spark, dim_store_details=rows)).collect()
    assert [tuple(r) for r in got] == [("A", None, None)] * 2


def test_running_maximum_ignores_how_rows_are_dealt(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(1000)) for i in range(500)]
    rng.shuffle(rows)
    got = running_max_before(spark.createDataFrame(rows, "i int, v int").repartition(7), ["i"], "v", "before").collect()
    most = None
    for r in sorted(got):
        assert r.before == most
        most = r.v if most is None else max(most, r.v)


def test_a_price_that_returns_starts_a_new_period(spark):
    day = dt.date(2020, 1, 1)
    load = lambda n: day + dt.timedelta(days=90 * n)
    rows = [(1, load(0), "P", "£2.00"), (2, load(1), "P", "£3.00"), (3, load(1), "P", "£2.00"), (4, load(2), "P", None),
            (5, load(3), "P", "£4.00"), (6, load(4), "P", "£2.00"), (7, load(0), None, "£1.00")]
    got = prices.product_price_history(spark.createDataFrame(rows, RAW_SCHEMAS["product_price_listings"]))
    end = dt.timedelta(days=1)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("P", load(0), load(3) - end, Decimal("2.00"), None),
        ("P", load(3), load(4) - end, Decimal("4.00"), Decimal("2.00")),
        ("P", load(4), None, Decimal("2.00"), Decimal("4.00"))]


def test_products_bought_together_count_each_buyer_once(spark, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_PART", 2)
    bought = {"u1": "AAB", "u2": "ABC", "u3": "BC", "u4": "D", None: "AD"}
    rows = [("d1", u, "1", "ST-1", p, 1) for u, ps in bought.items() for p in ps]
    got = customers.also_bought_products(star_with(spark, orders_table=rows), k=1).collect()
    assert sorted(tuple(r) for r in got) == [("A", 1, "B", 2), ("B", 1, "A", 2), ("C", 1, "B", 2)]


def test_forecasts_use_only_earlier_months(spark):
    counts = [(c, m, 10 * (1 + (m % 12 == 11)) * w) for c, w in (("diy", 1), ("pets", 3)) for m in range(36)]
    frame = lambda rows: spark.createDataFrame(rows, "category string, month_no int, order_rows long")
    got = {(r.category, r.month_no): r.forecast for r in forecast.forecast_months(frame(counts), 36).collect()}
    assert got == {(c, m + 12): n for c, m, n in counts if m >= 24}
    later = counts + [("diy", 40, 10**6)]
    assert {(r.category, r.month_no): r.forecast for r in forecast.forecast_months(frame(later), 36).collect()} == got


def test_categories_with_their_own_season_repeat_it(spark):
    """Two made-up categories sell in opposite halves of every year."""
    months = range(2018 * 12, 2022 * 12)
    counts = [(c, m, 25 if (m % 12 < 6) == (c == "diy") else 5) for c in ("diy", "pets") for m in months]
    table = spark.createDataFrame(counts, "category string, month_no int, order_rows long")
    assert {r.category for r in forecast.better_repeated(table, months[-12]).collect()} == {"diy", "pets"}


def test_buyers_listed_in_two_countries_count_all_their_orders_once(spark):
    def user(uuid, country):
        return (uuid, "A", "B", None, "c", "a@b.co", "x", "x", country, "1", None)

    star = star_with(spark, dim_users=[user("u1", "DE"), user("u1", "GB"), user("u2", "GB")],
                     orders_table=[("d1", "u1", "1", "ST-1", "P-1", 1), ("d2", "u2", "1", "ST-1", "P-1", 1)])
    got = {r.country_code: (r.buyers, r.repeat_buyers) for r in insights.repeat_buyers_by_country(star).collect()}
    assert got == {"DE": (1, 1), "GB": (2, 1)}


@pytest.mark.parametrize("doc", ['{"year": ["1", "2"], "month": ["1"]}', '{"year": "2020"}', '[1]', '"x"', '{"year": [1]',
                                 '{"year": {"0": "1", "0": "2"}}', '{"year": ["1"], "month": {"0": "1"}}'])
def test_documents_in_other_layouts_stop_the_job(spark, tmp_path, doc):
    with pytest.raises(ValueError):
        document_rows(doc)
    (tmp_path / "broken-document.json").write_text(doc)
    with pytest.raises(Exception, match="broken-document.json"):
        scan_json_documents(spark, str(tmp_path), RAW_SCHEMAS["sale_times"]).collect()


def test_labels_and_keys_may_be_missing(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps({"day": {"7": "1"}, "year": {"8": "2020", "7": None}}))
    (tmp_path / "b.json").write_text(json.dumps([{"year": 2021}, {}]))
    got = scan_json_documents(spark, str(tmp_path), RAW_SCHEMAS["sale_times"]).select("year", "day").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, "1"), ("2020", None), ("2021", None), (None, None)]))
