"""Load jobs on small raw tables built here, odd rows included.

All names, numbers and identifiers below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart.plans import loads
from starmart.schema import RAW_SCHEMAS
from starmart.sources.raw import extract_card_rows, read_product_listing
from starmart.sources.store_api import parse_store_responses, store_fetch_summary

U1 = "0123456789ABCDEF0123456789ABCDEF"
U1C = "01234567-89ab-cdef-0123-456789abcdef"
U2 = "11111111-2222-3333-4444-555555555555"


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def split(out):
    return [tuple(r) for r in out.table.collect()], [tuple(r) for r in out.rejects.collect()]


def user(i, cc="GB", join="2019-03-04", company="Acme", uuid=U2, first="Ann"):
    return (i, first, "Lee", "1980-01-02", company, "a@b.co", "1 Road", "UK", cc,
            "+44(0)20 7946-0001", join, uuid)


def test_users(spark):
    rows = [user(0, "GGB"), user(1, "GB"),               # equal after the GGB fix
            user(2, join="2019-02-30"),                  # impossible date: dropped
            user(3, company=None),                       # incomplete: dropped
            user(4, uuid="not-a-uuid", first="Bo"),      # rejected: user_uuid
            user(5, cc="GBR", uuid=U1, first="Cy"),      # rejected: country_code
            (6,) + ("NULL",) * 11]                       # junk: dropped
    good, bad = split(loads.load_dim_users(raw(spark, "legacy_users", rows)))
    assert good == [(U2, "Ann", "Lee", dt.date(1980, 1, 2), "Acme", "a@b.co", "1 Road", "UK",
                     "GB", "442079460001", dt.date(2019, 3, 4))]
    assert sorted(r[2] for r in bad) == ["country_code", "user_uuid"]
    assert all(r[0] == "dim_users" and r[1] == "legacy_users" for r in bad)
    assert json.loads([r for r in bad if r[2] == "user_uuid"][0][3])["user_uuid"] == "not-a-uuid"


def test_cards(spark):
    head = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed", "f.pdf", 1)
    rows = [head,
            ("??4000000000000002", "01/30", "VISA 16 digit", "2020-01-02", "f.pdf", 1),
            ("??4000000000000002", "01/30", "VISA 16 digit", "2020-01-02", "f.pdf", 1),
            ("0042", "01/30", "Maestro", "not a date", "f.pdf", 1),
            ("1234", "01/30", "Unknown Card", "2020-01-02", "f.pdf", 2),
            ("40000000000000000000", "01/30", "Maestro", "2020-01-02", "f.pdf", 2)]
    df = raw(spark, "card_document_rows", rows)
    assert extract_card_rows(df).count() == 5
    good, bad = split(loads.load_dim_card_details(df))
    assert good == [("4000000000000002", "01/30", "VISA 16 digit", dt.date(2020, 1, 2))] * 2 + \
        [("42", "01/30", "Maestro", None)]
    assert [r[2] for r in bad] == ["card_number"]


def body(code, continent="Europe", staff="12", opening="2010-06-12", cc="DE", lon="7.1",
         locality="Bonn", extra=None):
    rec = {"index": 1, "address": "1 Road", "longitude": lon, "lat": None, "locality": locality,
           "store_code": code, "staff_numbers": staff, "opening_date": opening,
           "store_type": "Local", "latitude": "50.7", "country_code": cc, "continent": continent}
    rec.update(extra or {})
    return json.dumps(rec)


def test_store_responses_and_dimension(spark):
    t = dt.datetime(2026, 3, 2, 6, 0, 0)
    later = t + dt.timedelta(minutes=1)
    rows = [
        (0, t, 200, body("WEB-1388012W", lon="N/A", locality="N/A", cc="GB")),
        (1, t, 503, '{"message": "Service Unavailable"}'),
        (1, later, 200, body("ST-1", continent="eeEurope", staff="J41")),
        (2, t, 200, body("ST-2", opening="bad")),             # rejected: opening_date
        (2, t, 200, body("ST-2a", opening="bad")),            # same time: greater body wins
        (3, t, 200, body("ST-3", continent="Asia")),          # dropped by the allow-list
        (4, t, 404, '{"message": "Store not found"}'),
        (5, t, 200, body("ST-5", staff="40000")),             # rejected: staff_numbers
        (5, t, 200, body("ST-5", staff="40000")),             # stored twice
    ]
    calls = raw(spark, "store_responses", rows)
    recs = {r.store_id: r for r in parse_store_responses(calls).collect()}
    assert sorted(recs) == [0, 1, 2, 3, 5]
    assert recs[2].store_code == "ST-2a" and recs[0]["index"] == "1" and recs[0].lat is None
    summary = {r.store_id: r for r in store_fetch_summary(calls).collect()}
    assert (summary[1].calls, summary[1].failed_calls, summary[1].final_status,
            summary[1].found) == (2, 1, 200, True)
    assert (summary[4].found, summary[4].final_status, summary[5].calls) == (False, 404, 2)
    good, bad = split(loads.load_dim_store_details(calls))
    by_code = {r[0]: r for r in good}
    assert by_code["WEB-1388012W"][4] is None and by_code["WEB-1388012W"][3] == "N/A"
    assert by_code["WEB-1388012W"][6] is None
    assert by_code["ST-1"][5] == "Europe" and by_code["ST-1"][8] == 41
    assert sorted((json.loads(r[3])["store_code"], r[2]) for r in bad) == [
        ("ST-2a", "opening_date"), ("ST-5", "staff_numbers")]


def product(i, weight="500g", price="£12.50", cat="diy", uuid=U1, ean="0012", code="P-1",
            removed="Still_available"):
    return (str(i), "Lamp, big", price, weight, cat, ean, "2020-01-02", uuid, removed, code)


def test_products(spark):
    rows = [product(0), product(1, weight="6 x 200g", price="£1,000.00", removed="Removed"),
            product(2, cat="NULL"), product(3, uuid="bad"), product(4, code="X" * 51),
            ("5",) + ("N/A",) * 9]
    df = raw(spark, "product_listing", rows)
    assert read_product_listing(df).where(F.col("row_no") == "5").first()[1] is None
    good, bad = split(loads.load_dim_products(df))
    assert good == [
        ("P-1", "Lamp, big", D("12.50"), 0.5, "Light", "diy", "12", dt.date(2020, 1, 2), U1C, True),
        ("P-1", "Lamp, big", None, 1.2, "Light", "diy", "12", dt.date(2020, 1, 2), U1C,
         False)]
    assert sorted(r[2] for r in bad) == ["product_code", "uuid"]


def order(i, d=U1, u=U2, card="??0042", store="ST-1", prod="P-1", q=2):
    return (i, i % 3, d, None, None, u, card, store, prod, None, q)


def test_orders(spark):
    rows = [order(0), order(1), order(2, d=None, store=None), order(3, u="bad"),
            order(4, q=40000), order(5, prod="P" * 51)]
    good, bad = split(loads.load_orders_table(raw(spark, "legacy_orders", rows)))
    assert good == [(U1C, U2, "42", "ST-1", "P-1", 2)] * 2 + [(None, U2, "42", None, "P-1", 2)]
    assert sorted(r[2] for r in bad) == ["product_code", "product_quantity", "user_uuid"]


def test_date_times(spark):
    rows = [("10:00:00", " 03 ", "2020", "04", "Morning", U1),
            ("10:00:00", "3", "2020", "4", "Morning", U1),
            ("10:00:00", "00", "02020", "4", "Evening", U2),
            ("10:00:00", "3", "20201", "4", "Midday", U2),
            ("NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
            ("10:00:00", "3", "2020", "4", "morning", U2)]
    good, bad = split(loads.load_dim_date_times(raw(spark, "sale_times", rows)))
    assert good == [(U1C, "2020", "3", "4", "10:00:00", "Morning")] * 2 + \
        [(U2, "2020", "0", "4", "10:00:00", "Evening")]
    assert [r[2] for r in bad] == ["year"]


def test_every_surviving_row_is_written_or_rejected(spark, data_dir):
    from starmart.plans.star import load_outputs
    for name, out in load_outputs(spark, f"{data_dir}/odd").items():
        staged = out.staged.count()
        assert out.table.count() + out.rejects.count() == staged, name
