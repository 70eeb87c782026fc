"""Physical-plan checks: the batch jobs stay in the JVM, windows without a
partition run only over aggregated rows, and filters reach the scans."""

import json
import re

import pytest

from starmart import jobs
from starmart.plans.star import Star

BATCH_JOBS = [
    "user_lifetime_value", "revenue_by_user_country", "new_users_by_join_month",
    "products_never_sold", "stores_without_sales", "users_without_orders",
    "store_rank_within_country", "store_type_mean_quantity", "repeat_buyers_by_country",
    "top_sales_days", "revenue_by_store", "revenue_by_category_month", "top_products_by_revenue",
    "revenue_by_country_year", "sales_by_time_period", "sales_by_weekday_hour",
    "revenue_by_card_provider", "units_by_weight_class", "revenue_per_staff_by_store",
    "available_vs_removed_revenue", "monthly_revenue_change", "running_revenue_by_year",
    "approx_distinct_buyers_by_month", "approx_distinct_products_by_store",
    "approx_quantity_quantiles_by_store_type", "approx_line_revenue_quantiles_by_category",
    "load_dim_users", "load_dim_card_details", "load_dim_store_details", "load_dim_products",
    "load_orders_table", "load_dim_date_times", "quarantine_rejects", "primary_key_violations",
    "foreign_key_violations", "constraint_audit", "table_row_counts", "column_profile",
    "fit_varchar_widths", "repeated_order_rows", "stores_by_country", "top_localities",
    "top_sales_months", "sales_by_channel", "sales_share_by_store_type",
    "top_sales_year_months", "staff_by_country", "country_sales_by_store_type",
    "sales_gap_by_year", "sales_gap_by_year_compat", "validate_user_contacts",
    "weight_conversion_differences", "revenue_by_store_opening_year",
    "category_share_by_store_country",
]

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_jobs(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not PYTHON_NODES.search(plan)


def test_heavy_hitters_stay_in_the_jvm(spark, data_dir):
    plan = plan_text(jobs.approx_top_products_by_units(spark, f"{data_dir}/sf0.001"))
    assert not PYTHON_NODES.search(plan)


def plan_tree(df):
    """The physical plan (before adaptive re-planning) as nested dicts."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    pos = 0

    def build():
        nonlocal pos
        node = nodes[pos]
        pos += 1
        node["children"] = [build() for _ in range(node.get("num-children", 0))]
        return node

    return build()


def walk(node):
    yield node
    for c in node["children"]:
        yield from walk(c)


def unpartitioned_windows(node):
    return [n for n in walk(node) if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_unpartitioned_windows_only_over_aggregates(spark, data_dir, name):
    tree = plan_tree(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for window in unpartitioned_windows(tree):
        below = [n["class"].rsplit(".", 1)[-1] for n in walk(window)]
        assert any("Aggregate" in c for c in below), below


def test_window_check_sees_unpartitioned_windows(spark, data_dir):
    tree = plan_tree(jobs.sales_gap_by_year(spark, f"{data_dir}/sf0.001"))
    assert unpartitioned_windows(tree)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = plan_text(jobs.top_sales_months(spark, f"{data_dir}/sf0.001"))
    dates_scan = [l for l in plan.splitlines() if "sale_times.parquet" in l][0]
    assert "PushedFilters: [In(time_period" in dates_scan
    orders_scan = [l for l in plan.splitlines() if "legacy_orders.parquet" in l][0]
    assert "level_0" not in orders_scan.split("ReadSchema")[1]


def test_key_audit_reads_each_table_once(spark, data_dir):
    from starmart.plans import quality

    audit = quality.constraint_audit(Star.from_sources(spark, f"{data_dir}/sf0.001"))
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 6


def test_wide_table_rows_travel_with_packed_keys(spark):
    from golden import golden_star
    from starmart.plans.insights import sales_wide_table

    plan = sales_wide_table(golden_star(spark))._jdf.queryExecution().analyzed()
    while "Rebalance" not in plan.nodeName():
        plan = plan.children().head()
    types = dict(field.split(":", 1) for field in re.findall(r"\w+:\w+", plan.schema().simpleString()))
    assert [types[c] for c in ("date_uuid", "user_uuid", "card_number")] == ["binary"] * 3
