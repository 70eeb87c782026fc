"""The nine business reports and the analytics on a hand-checked star."""

import datetime as dt
from decimal import Decimal as D

import pytest

from starmart.plans import insights, reports
from golden import golden_star


@pytest.fixture(scope="module")
def star(spark):
    return golden_star(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stores_by_country(star):
    assert rows(reports.stores_by_country(star)) == [("DE", 2), ("GB", 1), (None, 1)]


def test_top_localities(star):
    assert rows(reports.top_localities(star)) == [("Bonn", 2), ("Leeds", 1), (None, 1)]


def test_top_sales_months(star):
    assert rows(reports.top_sales_months(star)) == [(D("50.00"), "1"), (D("10.00"), "12")]


def test_sales_by_channel(star):
    assert sorted(rows(reports.sales_by_channel(star))) == [(1, 3, "Web"), (3, 9, "Offline")]


def test_sales_share_by_store_type(star):
    assert rows(reports.sales_share_by_store_type(star)) == [
        ("Web", D("30.00"), D("50.00")), ("Local", D("25.00"), D("41.67")),
        ("Outlet", D("5.00"), D("8.33"))]


def test_share_is_taken_before_the_cut(star):
    got = rows(reports.sales_share_by_store_type(star, k=1))
    assert got == [("Web", D("30.00"), D("50.00"))]


def test_top_sales_year_months(star):
    assert rows(reports.top_sales_year_months(star)) == [
        (D("35.00"), "2021", "1"), (D("15.00"), "2022", "1"), (D("10.00"), "2020", "12")]


def test_staff_by_country(star):
    assert rows(reports.staff_by_country(star)) == [(300, None), (40, "GB"), (30, "DE")]


def test_country_sales_by_store_type(star):
    assert rows(reports.country_sales_by_store_type(star)) == [
        (D("5.00"), "Outlet", "DE"), (D("10.00"), "Local", "DE")]


def test_sales_gap_by_year(star):
    got = rows(reports.sales_gap_by_year(star))
    assert [(y, m) for y, m, _ in got] == [("2020", None), ("2022", 31536000000), ("2021", 3601500)]
    assert got[0][2] is None
    assert got[1][2] == '"hours:" 8760,\t"minutes:" 0,\t"seconds:" 0 ,\t"milliseconds:" 0'
    assert got[2][2] == '"hours:" 1,\t"minutes:" 0,\t"seconds:" 1 ,\t"milliseconds:" 500'


def test_sales_gap_by_year_compat(star):
    got = rows(reports.sales_gap_by_year_compat(star))
    assert [(y, m) for y, m, _ in got] == [("2020", None), ("2022", 31536000000), ("2021", 3601500)]
    assert got[1][2] == '"hours:" 0,\t"minutes:" 0,\t"seconds:" 0 ,\t"milliseconds:" 0'
    assert got[2][2] == '"hours:" 1,\t"minutes:" 0,\t"seconds:" 1 ,\t"milliseconds:" 1500'


def test_sale_gaps_per_sale(star):
    got = sorted(rows(reports.sale_gaps_per_sale(star)))
    assert got == [
        ("d1", dt.datetime(2020, 12, 31, 23), None, None),
        ("d2", dt.datetime(2021, 1, 1, 1), dt.datetime(2020, 12, 31, 23), 7200000),
        ("d3", dt.datetime(2021, 1, 1, 1, 0, 3), dt.datetime(2021, 1, 1, 1), 3000),
        ("d4", dt.datetime(2022, 1, 1, 1, 0, 3), dt.datetime(2021, 1, 1, 1, 0, 3), 31536000000),
    ]


def test_user_lifetime_value(star):
    got = sorted(rows(insights.user_lifetime_value(star)))
    assert got[0] == ("u1", 2, 3, D("15.00"), dt.datetime(2020, 12, 31, 23), dt.datetime(2021, 1, 1, 1))


def test_revenue_by_user_country(star):
    assert rows(insights.revenue_by_user_country(star)) == [("GB", 1, 1, D("30.00")),
                                                            ("DE", 1, 2, D("15.00"))]


def test_monthly_revenue_change(star):
    got = rows(insights.monthly_revenue_change(star))
    assert got == [(2020, 12, D("10.00"), None, None),
                   (2021, 1, D("35.00"), D("10.00"), D("250.00")),
                   (2022, 1, D("15.00"), None, None)]


def test_running_revenue(star):
    got = rows(insights.running_revenue_by_year(star))
    assert got == [(2020, 12, D("10.00"), D("10.00")), (2021, 1, D("35.00"), D("35.00")),
                   (2022, 1, D("15.00"), D("15.00"))]


def test_store_rank(star):
    got = sorted(rows(insights.store_rank_within_country(star)), key=lambda r: (str(r[0]), r[1]))
    assert got == [("DE", "ST-1", D("10.00"), 1), ("DE", "ST-2", D("5.00"), 2),
                   ("GB", "ST-3", D("15.00"), 1), (None, "WEB-1388012W", D("30.00"), 1)]


def test_revenue_per_staff(star):
    got = {r[0]: r[5] for r in rows(insights.revenue_per_staff_by_store(star))}
    assert got == {"ST-1": D("1.00"), "ST-2": D("0.25"), "ST-3": D("0.38"),
                   "WEB-1388012W": D("0.10")}


def test_weekday_hour(star):
    got = sorted(rows(insights.sales_by_weekday_hour(star)))
    # 2020-12-31 was a Thursday, 2021-01-01 a Friday, 2022-01-01 a Saturday.
    assert got == [(4, 23, 1, D("10.00")), (5, 1, 2, D("35.00")), (6, 1, 1, D("15.00"))]


def test_top_sales_days(star):
    got = rows(insights.top_sales_days(star))
    assert got[0] == (dt.date(2021, 1, 1), 2, D("35.00"))


def test_never_sold_and_without(star):
    assert rows(insights.products_never_sold(star)) == []
    assert rows(insights.stores_without_sales(star)) == []
    assert rows(insights.users_without_orders(star)) == []


def test_repeat_buyers(star):
    got = sorted(rows(insights.repeat_buyers_by_country(star)))
    assert got == [("DE", 1, 1, 1.0), ("GB", 1, 0, 0.0)]


def test_card_provider(star):
    assert rows(insights.revenue_by_card_provider(star)) == [("Maestro", 1, D("30.00")),
                                                             ("VISA 16 digit", 2, D("15.00"))]


def test_category_share_by_store_country(star):
    got = sorted(rows(insights.category_share_by_store_country(star)), key=lambda r: (str(r[0]), r[1]))
    assert got == [("DE", "diy", D("5.00"), D("33.33")), ("DE", "homeware", D("10.00"), D("66.67")),
                   ("GB", "diy", D("15.00"), D("100.00")), (None, "homeware", D("30.00"), D("100.00"))]


def test_revenue_by_store_opening_year(star):
    assert rows(insights.revenue_by_store_opening_year(star)) == [(None, 4, 4, 12, D("60.00"))]


def test_all_reports_as_rows_keep_each_report_in_order(star):
    import json

    out = rows(reports.reports_as_rows(reports.run_all_reports(star)))
    by_report = {}
    for name, pos, row in out:
        by_report.setdefault(name, []).append((pos, json.loads(row)))
    assert set(by_report) == set(reports.CORE_REPORTS)
    localities = [r["locality"] for _, r in sorted(by_report["top_localities"])]
    assert localities == ["Bonn", "Leeds", None]
    years = [r["year"] for _, r in sorted(by_report["sales_gap_by_year"])]
    assert years == ["2020", "2022", "2021"]
