"""Named jobs.  Each takes ``(spark, source_dir)``, where ``source_dir``
holds the six raw source tables as ``<name>.parquet``, and returns a
DataFrame.  Jobs that write (the warehouse build and the streaming
ingests) keep their output under the warehouse root, see
:func:`starmart.config.warehouse_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import validate as _v
from starmart.functions import weight_to_kg, weight_to_kg_compat
from starmart.operators.transforms import keep_allowed
from starmart.plans import arrivals, customers, forecast, insights, places, prices, quality, reports
from starmart.plans import loads as _loads
from starmart.plans import warehouse as _warehouse
from starmart.plans.star import Star
from starmart.schema import CATEGORIES
from starmart.sources import raw as _raw
from starmart.sources import store_api
from starmart.streaming import jobs as _streaming


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_sources(spark, source_dir)


def _load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Store the table and its rejects in place of the previous load, and return what was written."""
    return _warehouse.Warehouse.at(spark).replace_table(source_dir, table)


# -- sources --------------------------------------------------------------

def extract_card_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card table rows of every document page, page headers removed."""
    return _raw.extract_card_rows(_raw.read_raw(spark, source_dir, "card_document_rows"))


def read_product_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products CSV rows as text with missing-value tokens as NULL."""
    return _raw.read_product_listing(_raw.read_raw(spark, source_dir, "product_listing"))


def parse_store_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """One store record per store id from the API call log."""
    return store_api.parse_store_responses(_raw.read_raw(spark, source_dir, "store_responses"))


def store_fetch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store id: attempts, failures, final outcome, record obtained."""
    return store_api.store_fetch_summary(_raw.read_raw(spark, source_dir, "store_responses"))


# -- load jobs ------------------------------------------------------------

def load_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy users cleaned, deduplicated and typed into the users dimension."""
    return _load(spark, source_dir, "dim_users")


def load_dim_card_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card document rows filtered to known providers and typed into the card dimension."""
    return _load(spark, source_dir, "dim_card_details")


def load_dim_store_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store API call log reduced to one record per store and typed into the store dimension."""
    return _load(spark, source_dir, "dim_store_details")


def load_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products CSV rows cleaned into the product dimension (kilograms, pence, weight class)."""
    return _load(spark, source_dir, "dim_products")


def load_orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy orders typed into the fact table, every row kept."""
    return _load(spark, source_dir, "orders_table")


def load_dim_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale-time rows filtered and normalised into the date dimension."""
    return _load(spark, source_dir, "dim_date_times")


def quarantine_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row the six load jobs reject, with the failing column, as
    stored beside the tables of the latest build of these sources."""
    return _warehouse.Warehouse.at(spark).rejects(_warehouse.written_run(spark, source_dir))


def validate_user_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw user e-mails and phones checked against the documented patterns."""
    u = _raw.read_raw(spark, source_dir, "legacy_users")
    return u.select("index", _v.validate_email("email_address").alias("email_address"),
                    _v.validate_phone("phone_number").alias("phone_number"),
                    _v.is_email("email_address").alias("email_valid"),
                    _v.is_phone("phone_number").alias("phone_valid"))


def weight_conversion_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept products whose corrected weight differs from the original
    conversion (NULL against a number counts as different)."""
    listing = _raw.read_product_listing(_raw.read_raw(spark, source_dir, "product_listing"))
    kept = keep_allowed(listing, "category", CATEGORIES)
    out = kept.select("product_code", "weight", weight_to_kg("weight").alias("weight_kg"),
                      weight_to_kg_compat("weight").alias("compat_weight_kg"))
    return out.where(~F.col("weight_kg").eqNullSafe(F.col("compat_weight_kg")))


# Reference SQL (DuckDB) over the raw tables for the two jobs above.
VALIDATE_USER_CONTACTS_SQL = r"""
SELECT "index",
  CASE WHEN regexp_full_match(email_address, '[a-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[a-z0-9!#$%&''*+/=?^_`{|}~-]+)*@[a-z0-9]([a-z0-9-]*[a-z0-9])?(\.[a-z0-9]([a-z0-9-]*[a-z0-9])?)+')
       THEN email_address END AS email_address,
  CASE WHEN regexp_full_match(phone_number, '(\+|\(\+)?[0-9 _()\-]*') THEN phone_number END AS phone_number,
  coalesce(regexp_full_match(email_address, '[a-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[a-z0-9!#$%&''*+/=?^_`{|}~-]+)*@[a-z0-9]([a-z0-9-]*[a-z0-9])?(\.[a-z0-9]([a-z0-9-]*[a-z0-9])?)+'), false) AS email_valid,
  coalesce(regexp_full_match(phone_number, '(\+|\(\+)?[0-9 _()\-]*'), false) AS phone_valid
FROM legacy_users
"""

WEIGHT_CONVERSION_DIFFERENCES_SQL = f"""
WITH p AS ({_loads.PRODUCT_LISTING_SQL}),
k AS (SELECT product_code, weight, regexp_replace(weight, ' \\.$', '') AS w FROM p
      WHERE category IN ('diy', 'food-and-drink', 'health-and-beauty', 'homeware', 'pets',
                         'sports-and-leisure', 'toys-and-games')),
c AS (SELECT product_code, weight, {_loads.WEIGHT_KG_SQL} AS weight_kg,
             CASE WHEN weight = '16oz' THEN 0.454
                  WHEN regexp_full_match(weight, '([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))(kg)?')
                  THEN regexp_extract(weight, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)', 0)::DOUBLE END
             AS compat_weight_kg FROM k)
SELECT * FROM c WHERE weight_kg IS DISTINCT FROM compat_weight_kg
"""


# -- integrity and profiling ----------------------------------------------

def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated primary keys of the five dimensions."""
    return quality.primary_key_violations(_star(spark, source_dir))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact key values missing from their dimension."""
    return quality.foreign_key_violations(_star(spark, source_dir))


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per key constraint with its number of violating rows."""
    return quality.constraint_audit(_star(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each of the six star tables."""
    return quality.table_row_counts(_star(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, declared length, longest value and NULL count of every star column."""
    return quality.column_profile(_star(spark, source_dir))


def fit_varchar_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value of the fact's three code columns."""
    return quality.fit_varchar_widths(_star(spark, source_dir))


def repeated_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows occurring more than once, with their number of copies."""
    return quality.repeated_order_rows(_star(spark, source_dir))


def orphan_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows naming keys missing from their dimensions."""
    return quality.orphan_order_rows(_star(spark, source_dir))


# -- the nine business reports --------------------------------------------

def stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores per country code, largest first."""
    return reports.stores_by_country(_star(spark, source_dir))


def top_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven localities with the most stores."""
    return reports.top_localities(_star(spark, source_dir))


def top_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven calendar months with the most revenue, all years pooled."""
    return reports.top_sales_months(_star(spark, source_dir))


def sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows and units through the web store versus offline stores."""
    return reports.sales_by_channel(_star(spark, source_dir))


def sales_share_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five store types with the most revenue and their share of all revenue."""
    return reports.sales_share_by_store_type(_star(spark, source_dir))


def top_sales_year_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven best year-months across all years."""
    return reports.top_sales_year_months(_star(spark, source_dir))


def staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total staff per country code, largest first."""
    return reports.staff_by_country(_star(spark, source_dir))


def country_sales_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store type among German stores, smallest first."""
    return reports.country_sales_by_store_type(_star(spark, source_dir))


def sales_gap_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five years with the longest mean gap between consecutive sales."""
    return reports.sales_gap_by_year(_star(spark, source_dir))


def sales_gap_by_year_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sale-gap report with the original label layout."""
    return reports.sales_gap_by_year_compat(_star(spark, source_dir))


def sale_gaps_per_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the sale just before it and the gap in milliseconds."""
    return reports.sale_gaps_per_sale(_star(spark, source_dir))


# -- analytics ----------------------------------------------------------------

def _insight(name: str):
    fn = getattr(insights, name)

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_star(spark, source_dir))

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = fn.__doc__
    return job


user_lifetime_value = _insight("user_lifetime_value")
revenue_by_user_country = _insight("revenue_by_user_country")
new_users_by_join_month = _insight("new_users_by_join_month")
products_never_sold = _insight("products_never_sold")
stores_without_sales = _insight("stores_without_sales")
users_without_orders = _insight("users_without_orders")
store_rank_within_country = _insight("store_rank_within_country")
store_type_mean_quantity = _insight("store_type_mean_quantity")
repeat_buyers_by_country = _insight("repeat_buyers_by_country")
top_sales_days = _insight("top_sales_days")
revenue_by_store = _insight("revenue_by_store")
revenue_by_category_month = _insight("revenue_by_category_month")
top_products_by_revenue = _insight("top_products_by_revenue")
revenue_by_country_year = _insight("revenue_by_country_year")
sales_by_time_period = _insight("sales_by_time_period")
sales_by_weekday_hour = _insight("sales_by_weekday_hour")
sales_by_weekday_hour_by_country = _insight("sales_by_weekday_hour_by_country")
revenue_by_card_provider = _insight("revenue_by_card_provider")
units_by_weight_class = _insight("units_by_weight_class")
revenue_per_staff_by_store = _insight("revenue_per_staff_by_store")
available_vs_removed_revenue = _insight("available_vs_removed_revenue")
monthly_revenue_change = _insight("monthly_revenue_change")
running_revenue_by_year = _insight("running_revenue_by_year")
approx_distinct_buyers_by_month = _insight("approx_distinct_buyers_by_month")
approx_distinct_products_by_store = _insight("approx_distinct_products_by_store")
approx_quantity_quantiles_by_store_type = _insight("approx_quantity_quantiles_by_store_type")
approx_line_revenue_quantiles_by_category = _insight("approx_line_revenue_quantiles_by_category")
approx_top_products_by_units = _insight("approx_top_products_by_units")
revenue_by_store_opening_year = _insight("revenue_by_store_opening_year")
category_share_by_store_country = _insight("category_share_by_store_country")


def also_bought_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the five others that most of its buyers also bought."""
    return customers.also_bought_products(_star(spark, source_dir))


def buyer_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the buyers won in each month buy again in each later month."""
    return customers.buyer_retention_by_cohort(_star(spark, source_dir))


def linked_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that belong to one customer by shared cards, e-mails or phones."""
    return customers.linked_customer_accounts(_star(spark, source_dir))


def nearest_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each store, the closest other store and its distance."""
    return places.nearest_store(_star(spark, source_dir))


def forecast_category_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and actual monthly order rows per category for the latest year."""
    return forecast.forecast_category_orders(_star(spark, source_dir))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price periods of each product across past loads."""
    return prices.product_price_history(_raw.read_raw(spark, source_dir, "product_price_listings"))


def revenue_at_sale_day_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month at the prices of the day of sale and at current prices."""
    return prices.revenue_at_sale_day_price(
        _star(spark, source_dir), _raw.read_raw(spark, source_dir, "product_price_listings"))


def late_sale_time_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per arrival batch that came after newer sales, and how late they were."""
    return arrivals.late_sale_time_rows(_raw.read_raw(spark, source_dir, "sale_time_arrivals"))


# -- the warehouse ------------------------------------------------------------

def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a new warehouse version; returns the key audit
    that decides whether the version is published."""
    return _warehouse.build_warehouse(spark, source_dir)


def refresh_warehouse_incrementally(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Load a delivery of new raw rows on top of the latest warehouse version."""
    return _warehouse.refresh_warehouse_incrementally(spark, delivery_dir)


def resume_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish a stopped build of these sources (or return the audit of the
    finished one); returns the key audit."""
    return _warehouse.resume_warehouse_build(spark, source_dir)


def cleaning_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, rejected and written by each load job, as counted
    during the load of the latest build of these sources."""
    run_id = _warehouse.written_run(spark, source_dir)
    return _warehouse.Warehouse.at(spark).cleaning_yield(run_id)


def sales_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide sales table, partitioned by year, into a new export
    folder under the warehouse root and return what was written."""
    wide = insights.sales_wide_table(_star(spark, source_dir))
    path = _warehouse.new_export_path(spark, "sales_wide_table")
    # A copy names the folders, as folder names cannot tell an empty year from NULL.
    wide.withColumn("sale_year", F.col("year")).write.partitionBy("sale_year").option("compression", "zstd").parquet(path)
    return spark.read.schema(wide.schema).parquet(path).select(*wide.columns)


# -- streaming ------------------------------------------------------------------

def stream_orders_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed orders appended to the fact table (exactly once)."""
    return _streaming.stream_orders_ingest(spark, source_dir)


def stream_date_times_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed sale times appended to the date dimension, late rows kept."""
    return _streaming.stream_date_times_ingest(spark, source_dir)


def stream_revenue_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year-month over two streams arriving in any order."""
    return _streaming.stream_revenue_by_year_month(spark, source_dir)


def stream_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running web versus offline totals over streamed orders."""
    return _streaming.stream_sales_by_channel(spark, source_dir)


def stream_store_responses_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest store record per id over streamed API responses."""
    return _streaming.stream_store_responses_latest(spark, source_dir)


def stream_sale_gaps_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean sale gap per year over streamed sale times."""
    return _streaming.stream_sale_gaps_by_year(spark, source_dir)


def run_all_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine business reports in one frame (report, position, row).

    They run over the current published warehouse version if it was built
    from these sources, otherwise over the star as the load jobs return it.
    """
    wh = _warehouse.Warehouse.at(spark)
    current = wh.current_run(source_dir)
    star = wh.star(current) if current else _star(spark, source_dir)
    return reports.reports_as_rows(reports.run_all_reports(star))
