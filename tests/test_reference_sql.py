"""Every job that plain SQL can state is compared with DuckDB on the
sample tables (sf0.01) and on the odd tables (NULLs, repeats, junk)."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from starmart import jobs
from starmart.plans import arrivals, customers, insights, loads, places, prices, quality, reports
from starmart.plans.loads import with_star
from starmart.sources import raw, store_api

RAW = ["legacy_users", "card_document_rows", "store_responses", "product_listing",
       "legacy_orders", "sale_times", "product_price_listings", "sale_time_arrivals"]

CASES = {
    "load_dim_users": with_star("SELECT * FROM dim_users"),
    "load_dim_card_details": with_star("SELECT * FROM dim_card_details"),
    "load_dim_store_details": with_star("SELECT * FROM dim_store_details"),
    "load_dim_products": with_star("SELECT * FROM dim_products"),
    "load_orders_table": with_star("SELECT * FROM orders_table"),
    "load_dim_date_times": with_star("SELECT * FROM dim_date_times"),
    "extract_card_rows": raw.EXTRACT_CARD_ROWS_SQL,
    "read_product_listing": loads.PRODUCT_LISTING_SQL,
    "parse_store_responses": loads.STORE_RECORDS_SQL,
    "store_fetch_summary": store_api.STORE_FETCH_SUMMARY_SQL,
    "validate_user_contacts": jobs.VALIDATE_USER_CONTACTS_SQL,
    "weight_conversion_differences": jobs.WEIGHT_CONVERSION_DIFFERENCES_SQL,
    "primary_key_violations": with_star(quality.PRIMARY_KEY_VIOLATIONS_SQL),
    "foreign_key_violations": with_star(quality.FOREIGN_KEY_VIOLATIONS_SQL),
    "constraint_audit": with_star(quality.CONSTRAINT_AUDIT_SQL),
    "table_row_counts": with_star(quality.TABLE_ROW_COUNTS_SQL),
    "fit_varchar_widths": with_star(quality.FIT_VARCHAR_WIDTHS_SQL),
    "repeated_order_rows": with_star(quality.REPEATED_ORDER_ROWS_SQL),
    "orphan_order_rows": with_star(quality.ORPHAN_ORDER_ROWS_SQL),
    "stores_by_country": with_star(reports.STORES_BY_COUNTRY_SQL),
    "top_localities": with_star(reports.TOP_LOCALITIES_SQL),
    "top_sales_months": with_star(reports.TOP_SALES_MONTHS_SQL),
    "sales_by_channel": with_star(reports.SALES_BY_CHANNEL_SQL),
    "sales_share_by_store_type": with_star(reports.SALES_SHARE_BY_STORE_TYPE_SQL),
    "top_sales_year_months": with_star(reports.TOP_SALES_YEAR_MONTHS_SQL),
    "staff_by_country": with_star(reports.STAFF_BY_COUNTRY_SQL),
    "country_sales_by_store_type": with_star(reports.COUNTRY_SALES_BY_STORE_TYPE_SQL),
    "sales_gap_by_year": with_star(reports.SALES_GAP_BY_YEAR_SQL),
    "sale_gaps_per_sale": with_star(reports.SALE_GAPS_PER_SALE_SQL),
    "user_lifetime_value": with_star(insights.USER_LIFETIME_VALUE_SQL),
    "revenue_by_user_country": with_star(insights.REVENUE_BY_USER_COUNTRY_SQL),
    "new_users_by_join_month": with_star(insights.NEW_USERS_BY_JOIN_MONTH_SQL),
    "products_never_sold": with_star(insights.PRODUCTS_NEVER_SOLD_SQL),
    "stores_without_sales": with_star(insights.STORES_WITHOUT_SALES_SQL),
    "users_without_orders": with_star(insights.USERS_WITHOUT_ORDERS_SQL),
    "store_rank_within_country": with_star(insights.STORE_RANK_WITHIN_COUNTRY_SQL),
    "store_type_mean_quantity": with_star(insights.STORE_TYPE_MEAN_QUANTITY_SQL),
    "repeat_buyers_by_country": with_star(insights.REPEAT_BUYERS_BY_COUNTRY_SQL),
    "top_sales_days": with_star(insights.TOP_SALES_DAYS_SQL),
    "revenue_by_store": with_star(insights.REVENUE_BY_STORE_SQL),
    "revenue_by_category_month": with_star(insights.REVENUE_BY_CATEGORY_MONTH_SQL),
    "top_products_by_revenue": with_star(insights.TOP_PRODUCTS_BY_REVENUE_SQL),
    "revenue_by_country_year": with_star(insights.REVENUE_BY_COUNTRY_YEAR_SQL),
    "sales_by_time_period": with_star(insights.SALES_BY_TIME_PERIOD_SQL),
    "sales_by_weekday_hour": with_star(insights.SALES_BY_WEEKDAY_HOUR_SQL),
    "sales_by_weekday_hour_by_country": with_star(insights.SALES_BY_WEEKDAY_HOUR_BY_COUNTRY_SQL),
    "revenue_by_card_provider": with_star(insights.REVENUE_BY_CARD_PROVIDER_SQL),
    "units_by_weight_class": with_star(insights.UNITS_BY_WEIGHT_CLASS_SQL),
    "revenue_per_staff_by_store": with_star(insights.REVENUE_PER_STAFF_BY_STORE_SQL),
    "available_vs_removed_revenue": with_star(insights.AVAILABLE_VS_REMOVED_REVENUE_SQL),
    "monthly_revenue_change": with_star(insights.MONTHLY_REVENUE_CHANGE_SQL),
    "running_revenue_by_year": with_star(insights.RUNNING_REVENUE_BY_YEAR_SQL),
    "revenue_by_store_opening_year": with_star(insights.REVENUE_BY_STORE_OPENING_YEAR_SQL),
    "column_profile": with_star(quality.COLUMN_PROFILE_SQL),
    "cleaning_yield": with_star(loads.CLEANING_YIELD_SQL),
    "build_warehouse": with_star(quality.CONSTRAINT_AUDIT_SQL),
    "resume_warehouse_build": with_star(quality.CONSTRAINT_AUDIT_SQL),
    "sales_wide_table": with_star(insights.SALES_WIDE_TABLE_SQL),
    "stream_sale_gaps_by_year": with_star(reports.SALES_GAP_ALL_YEARS_SQL),
    "stream_revenue_by_year_month": with_star(reports.REVENUE_BY_YEAR_MONTH_SQL),
    "stream_sales_by_channel": with_star(reports.SALES_BY_CHANNEL_SQL),
    "stream_store_responses_latest": loads.STORE_RECORDS_SQL,
    "category_share_by_store_country": with_star(insights.CATEGORY_SHARE_BY_STORE_COUNTRY_SQL),
    "also_bought_products": with_star(customers.ALSO_BOUGHT_PRODUCTS_SQL),
    "buyer_retention_by_cohort": with_star(customers.BUYER_RETENTION_BY_COHORT_SQL),
    "linked_customer_accounts": with_star(customers.LINKED_CUSTOMER_ACCOUNTS_SQL),
    "nearest_store": with_star(places.NEAREST_STORE_SQL),
    "product_price_history": prices.PRODUCT_PRICE_HISTORY_SQL,
    "revenue_at_sale_day_price": with_star(prices.REVENUE_AT_SALE_DAY_PRICE_SQL),
    "late_sale_time_rows": arrivals.LATE_SALE_TIME_ROWS_SQL,
}

ORDERED = {"stores_by_country", "top_localities", "top_sales_months", "sales_share_by_store_type",
           "top_sales_year_months", "staff_by_country", "country_sales_by_store_type",
           "sales_gap_by_year", "top_sales_days", "top_products_by_revenue",
           "revenue_by_user_country", "revenue_by_card_provider", "new_users_by_join_month",
           "monthly_revenue_change", "running_revenue_by_year", "revenue_by_store_opening_year"}


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sample, name):
    folder, con = sample
    got = [tuple(norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = [tuple(norm(x) for x in r) for r in con.execute(CASES[name]).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert Counter(got) == Counter(want)


def test_quarantine_matches_the_yield_and_names_target_columns(spark, sample):
    from starmart.schema import WAREHOUSE

    folder, con = sample
    rejected = {t: n for t, _, _, n, _ in con.execute(with_star(loads.CLEANING_YIELD_SQL)).fetchall()}
    got = Counter()
    for r in jobs.quarantine_rejects(spark, folder).collect():
        assert r.reason in [c.name for c in WAREHOUSE[r.table_name]]
        assert r.raw_row.startswith("{")
        got[r.table_name] += 1
    assert {t: got.get(t, 0) for t in rejected} == rejected
