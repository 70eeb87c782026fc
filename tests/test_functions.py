"""Edge cases of the column expressions, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import functions as sf


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    return [r[0] for r in one_col(spark, values, dtype).select(fn(F.col("v"))).collect()]


def test_fix_typos(spark):
    got = apply(spark, lambda c: sf.fix_typos(c, {"GGB": "GB"}), ["GGB", "DE", None])
    assert got == ["GB", "DE", None]
    got = apply(spark, lambda c: sf.fix_typos(c, {"eeEurope": "Europe", "eeAmerica": "America"}),
                ["eeEurope", "eeAmerica", "Asia"])
    assert got == ["Europe", "America", "Asia"]


def test_repair_integer(spark):
    got = apply(spark, sf.repair_integer, ["J41", "6n2", "5x", "abc", None, "12"])
    assert got == [41, 62, 5, None, None, 12]


def test_normalize_phone(spark):
    got = apply(spark, sf.normalize_phone,
                ["+44(0)20 7946 0001", "(020) 7946-0001", "555-0100x12", "none", None])
    assert got == ["442079460001", "02079460001", "555010012", "", None]


def test_normalize_identifier(spark):
    got = apply(spark, sf.normalize_identifier,
                ["??4000000000000002", "0042", "000", "9999999999999999999", "12AB",
                 " 4000 ", None])
    assert got == ["4000000000000002", "42", "0", "9999999999999999999", None, "4000", None]


def test_parse_price(spark):
    got = apply(spark, sf.parse_price, ["£12.50", "7", "£1,000.00", "free", None, "£2.665"])
    assert got == [Decimal("12.50"), Decimal("7.00"), None, None, None, Decimal("2.67")]


def test_weight_to_kg(spark):
    got = apply(spark, sf.weight_to_kg,
                ["1.5kg", "3", "16oz", "heavy", "500g", "250ml", "6 x 200g", "77g .", "8oz", None])
    assert got == [1.5, 3.0, 0.454, None, 0.5, 0.25, 1.2, 0.077, 0.227, None]


def test_weight_to_kg_compat(spark):
    got = apply(spark, sf.weight_to_kg_compat,
                ["1.5kg", "3", "16oz", "heavy", "500g", "250ml", "6 x 200g", "77g .", "8oz"])
    assert got == [1.5, 3.0, 0.454, None, None, None, None, None, None]


def test_parse_mixed_dates(spark):
    values = ["2010-03-04", "2010/3/4", "2010 March 04", "March 2010 04", "4 March 2010",
              "03/04/2010", "2010-03-04 10:00:00", "13/04/2010", "2010-02-30", "NULL", None]
    got = apply(spark, sf.parse_mixed_dates, values)
    d = dt.date(2010, 3, 4)
    assert got == [d, d, d, d, d, d, d, dt.date(2010, 4, 13), None, None, None]


def test_email(spark):
    values = ["a.b@example.com", "A@example.com", "a@@example.com", "a..b@example.com",
              "a@example", "x@-bad.com", None]
    assert apply(spark, sf.validate_email, values) == ["a.b@example.com"] + [None] * 6
    assert apply(spark, sf.is_email, values) == [True] + [False] * 6


def test_phone(spark):
    values = ["(+44) 20-7946", "", "555.0100", "555x12", "+44 20", "4+4", None]
    assert apply(spark, sf.validate_phone, values) == ["(+44) 20-7946", "", None, None,
                                                       "+44 20", None, None]


def test_canonical_uuid(spark):
    values = ["{0123456789ABCDEF0123456789ABCDEF}", "01234567-89ab-cdef-0123-456789abcdef",
              "xyz", "{0123456789abcdef0123456789abcdef", "0123-4567-89ab-cdef-0123-4567-89ab-cdef",
              None]
    canon = "01234567-89ab-cdef-0123-456789abcdef"
    assert apply(spark, sf.canonical_uuid, values) == [canon, canon, None, None, canon, None]


def test_sale_instant(spark):
    df = spark.createDataFrame(
        [("2020", "2", "3", "01:02:03"), ("2020", "2", "30", "01:02:03"),
         ("2020", "2", "3", "24:00:00"), ("2020", "2", "3", "1:2:60"), ("x", "2", "3", "01:02:03")],
        "y string, m string, d string, t string")
    got = [r[0] for r in df.select(sf.sale_instant("y", "m", "d", "t")).collect()]
    assert got == [dt.datetime(2020, 2, 3, 1, 2, 3), None, None, None, None]


def test_format_duration(spark):
    got = apply(spark, sf.format_duration, [3601500, 31536000000, None], "bigint")
    assert got[0] == '"hours:" 1,\t"minutes:" 0,\t"seconds:" 1 ,\t"milliseconds:" 500'
    assert got[1] == '"hours:" 8760,\t"minutes:" 0,\t"seconds:" 0 ,\t"milliseconds:" 0'
    assert got[2] is None


def test_format_duration_compat(spark):
    df = spark.createDataFrame([(3601500, 0), (31536000000, 365), (None, None)],
                               "ms bigint, days bigint")
    got = [r[0] for r in df.select(sf.format_duration_compat("ms", "days")).collect()]
    assert got[0] == '"hours:" 1,\t"minutes:" 0,\t"seconds:" 1 ,\t"milliseconds:" 1500'
    assert got[1] == '"hours:" 0,\t"minutes:" 0,\t"seconds:" 0 ,\t"milliseconds:" 0'
    assert got[2] == '"hours:" ,\t"minutes:" ,\t"seconds:"  ,\t"milliseconds:" '


def test_round_money(spark):
    got = apply(spark, sf.round_money, [Decimal("2.665"), Decimal("-2.665")], "decimal(10,3)")
    assert got == [Decimal("2.67"), Decimal("-2.67")]


def test_weight_class(spark):
    got = apply(spark, sf.weight_class, [1.99, 3.0, 40.0, 41.0, 140.0, 2.0, 2.5, 40.5, 141.0, None],
                "double")
    assert got == ["Light", "Mid_Sized", "Mid_Sized", "Heavy", "Heavy"] + ["Truck_required"] * 5


def test_availability_flag(spark):
    got = apply(spark, sf.availability_flag, ["Still_available", "StillXy", "Still", "Removed", None])
    assert got == [True, True, False, False, False]


def test_sales_channel(spark):
    got = apply(spark, sf.sales_channel, ["WEB-1", "web-1", "ST-1", None])
    assert got == ["Web", "Offline", "Offline", "Offline"]


def test_packed_keys_are_short_and_give_back_the_text(spark):
    uuid = "0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9"
    values = [uuid, "4000115961739", "40001159617390", "7", "9" * 30, "9" * 31, "1" * 32, "0", "07", "", " 7", "7\n",
              uuid.upper(), uuid.replace("-", ""), "é", "\x00", "sixteen letters.", None]
    packed = apply(spark, sf.packed_key, values)
    assert [len(p) for p in packed[:5]] == [16, 7, 7, 1, 15]
    assert len({bytes(p) for p in packed[:-1]}) == len(values) - 1
    assert apply(spark, lambda c: sf.unpacked_key(sf.packed_key(c)), values) == values


def test_null_tokens(spark):
    from starmart.schema import CSV_NULL_TOKENS
    got = apply(spark, lambda c: sf.null_tokens(c, CSV_NULL_TOKENS), ["NULL", " NULL", "nan", "x", ""])
    assert got == [None, " NULL", None, "x", None]


def test_exact_ratio_rounds_half_away_from_zero(spark):
    from starmart.operators.analytics import exact_ratio
    rows = [("1.00", "8"), ("-1.00", "8"), ("2.00", "3"), ("1.00", "0"), (None, "2"),
            ("0.01", "200"), ("100.00", "-3")]
    df = spark.createDataFrame(rows, "x string, y string").select(
        F.col("x").cast("decimal(38,2)").alias("x"), F.col("y").cast("decimal(38,2)").alias("y"))
    got = [r[0] for r in df.select(exact_ratio(F.col("x"), F.col("y"))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), None, None,
                   Decimal("0.00"), Decimal("-33.33")]


def test_gaps_ignore_the_session_time_zone(spark):
    # 2021-03-14 02:30 does not exist in New York; wall-clock gaps must not care.
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 14, 1, 30), dt.datetime(2021, 3, 14, 3, 30))],
        "a timestamp_ntz, b timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(sf.time_between("a", "b")).first()[0] == 2 * 3600 * 1000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
