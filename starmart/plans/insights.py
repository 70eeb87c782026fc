"""Revenue, customer and catalogue analytics over the star schema.

Same conventions as :mod:`starmart.plans.reports`: inner equi-joins on
exact text, exact decimal revenue, explicit NULL ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import functions as sf
from starmart.operators.analytics import MONEY, exact_ratio, exact_sum, line_revenue, top_k
from starmart.operators.sketches import heavy_hitters
from starmart.operators.transforms import left_join
from starmart.plans.reports import (
    _DATED, _PRICED, _REV, _sql_ratio, _stores, dated_priced_orders, priced_orders,
)
from starmart.plans.star import Star


def _rounded(c: str) -> Column:
    return F.round(c, 2).cast(MONEY)


def user_lifetime_value(star: Star) -> DataFrame:
    """Per buying user: order rows, units, revenue, first and last sale."""
    rows = dated_priced_orders(star).where(F.col("user_uuid").isNotNull())
    ts = sf.sale_instant("year", "month", "day", "timestamp")
    return rows.groupBy("user_uuid").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"),
        F.min(ts).alias("first_sale"), F.max(ts).alias("last_sale"))


def revenue_by_user_country(star: Star) -> DataFrame:
    """Buyers, order rows and revenue per country of the buying user."""
    users = star.dim_users.select("user_uuid", "country_code")
    per_user = (priced_orders(star).join(users, "user_uuid")
                .groupBy("country_code", "user_uuid")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_r")))
    return (per_user.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_n").alias("order_rows"),
                 F.sum("_r").alias("_sum"))
            .orderBy(F.desc_nulls_first("_sum"), F.asc_nulls_last("country_code"))
            .select("country_code", "buyers", "order_rows", _rounded("_sum").alias("revenue")))


def new_users_by_join_month(star: Star) -> DataFrame:
    """Users who joined in each calendar month, per country."""
    u = star.dim_users
    return (u.groupBy("country_code", F.year("join_date").alias("join_year"),
                      F.month("join_date").alias("join_month"))
            .agg(F.count(F.lit(1)).alias("new_users"))
            .orderBy("join_year", "join_month", F.asc_nulls_last("country_code")))


def products_never_sold(star: Star) -> DataFrame:
    """Catalogue rows whose product code no order row names."""
    sold = star.orders_table.select("product_code").where(F.col("product_code").isNotNull())
    return (star.dim_products.join(sold, "product_code", "left_anti")
            .select("product_code", "product_name", "category", "still_available"))


def stores_without_sales(star: Star) -> DataFrame:
    """Store rows whose store code no order row names."""
    sold = star.orders_table.select("store_code").where(F.col("store_code").isNotNull())
    return (star.dim_store_details.join(sold, "store_code", "left_anti")
            .select("store_code", "store_type", "country_code", "opening_date"))


def users_without_orders(star: Star) -> DataFrame:
    """Registered users that no order row names."""
    buyers = star.orders_table.select("user_uuid").where(F.col("user_uuid").isNotNull())
    return (star.dim_users.join(buyers, "user_uuid", "left_anti")
            .select("user_uuid", "country_code", "join_date"))


def store_rank_within_country(star: Star) -> DataFrame:
    """Stores ranked by revenue within their country (ties share a rank,
    NULL revenue last).  The ranking window runs over one row per store."""
    g = (priced_orders(star).join(_stores(star), "store_code")
         .groupBy("country_code", "store_code").agg(exact_sum("revenue").alias("revenue")))
    w = Window.partitionBy("country_code").orderBy(F.desc_nulls_last("revenue"))
    return g.withColumn("rank_in_country", F.rank().over(w).cast("int"))


def store_type_mean_quantity(star: Star) -> DataFrame:
    """Mean units per order row for each store type."""
    return (star.orders_table.join(_stores(star), "store_code").groupBy("store_type")
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.avg("product_quantity").cast("double").alias("mean_quantity")))


def repeat_buyers_by_country(star: Star) -> DataFrame:
    """Per user country: buyers, buyers who came back, and their share.  All
    purchases of a user count, in whichever country they are listed."""
    users = star.dim_users.select("user_uuid", "country_code")
    per_user = (star.orders_table.join(users, "user_uuid")
                .groupBy("country_code", "user_uuid").agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_n", F.sum("_n").over(Window.partitionBy("user_uuid"))))
    return (per_user.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("_n") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_share", (F.col("repeat_buyers") / F.col("buyers")).cast("double")))


def top_sales_days(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` calendar days with the most revenue."""
    rows = dated_priced_orders(star).withColumn("sale_date", sf.sale_date("year", "month", "day"))
    g = (rows.where(F.col("sale_date").isNotNull()).groupBy("sale_date")
         .agg(F.count(F.lit(1)).alias("order_rows"), exact_sum("revenue").alias("revenue")))
    return top_k(g, k, [F.desc_nulls_first("revenue"), F.asc("sale_date")])


def revenue_by_store(star: Star) -> DataFrame:
    """Order rows, units and revenue per store code (priced rows only)."""
    return priced_orders(star).groupBy("store_code").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"))


def revenue_by_category_month(star: Star) -> DataFrame:
    """Units and revenue per product category and calendar year-month."""
    return dated_priced_orders(star).groupBy("category", "year", "month").agg(
        F.sum("product_quantity").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"))


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue."""
    g = priced_orders(star).groupBy("product_code", "product_name", "category").agg(
        F.sum("product_quantity").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"))
    return top_k(g, k, [F.desc_nulls_first("revenue"), F.asc_nulls_last("product_code"),
                        F.asc_nulls_last("product_name"), F.asc_nulls_last("category")])


def revenue_by_country_year(star: Star) -> DataFrame:
    """Revenue per store country and sale year, rounded to pence."""
    stores = star.dim_store_details.select("store_code", "country_code")
    return (dated_priced_orders(star).join(stores, "store_code")
            .groupBy("country_code", "year")
            .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("revenue").alias("_sum"))
            .select("country_code", "year", "order_rows", _rounded("_sum").alias("revenue")))


def sales_by_time_period(star: Star) -> DataFrame:
    """Order rows, units and revenue per time-of-day band."""
    return dated_priced_orders(star).groupBy("time_period").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"))


def sales_by_weekday_hour(star: Star) -> DataFrame:
    """Order rows and revenue per ISO weekday (1 = Monday) and hour."""
    rows = dated_priced_orders(star).withColumn(
        "_ts", sf.sale_instant("year", "month", "day", "timestamp")).where(F.col("_ts").isNotNull())
    return rows.groupBy((F.weekday("_ts") + 1).cast("int").alias("weekday"),
                        F.hour("_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("order_rows"), exact_sum("revenue").alias("revenue"))


def sales_by_weekday_hour_by_country(star: Star) -> DataFrame:
    """Order rows and revenue per store country, ISO weekday and hour, for
    staffing plans."""
    stores = star.dim_store_details.select("store_code", "country_code")
    rows = dated_priced_orders(star).join(stores, "store_code").withColumn(
        "_ts", sf.sale_instant("year", "month", "day", "timestamp")).where(F.col("_ts").isNotNull())
    return rows.groupBy("country_code", (F.weekday("_ts") + 1).cast("int").alias("weekday"),
                        F.hour("_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("order_rows"), exact_sum("revenue").alias("revenue"))


def revenue_by_card_provider(star: Star) -> DataFrame:
    """Order rows and revenue per payment card provider."""
    cards = star.dim_card_details.select("card_number", "card_provider")
    return (priced_orders(star).join(cards, "card_number").groupBy("card_provider")
            .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("revenue").alias("_sum"))
            .orderBy(F.desc_nulls_first("_sum"), F.asc_nulls_last("card_provider"))
            .select("card_provider", "order_rows", _rounded("_sum").alias("revenue")))


def units_by_weight_class(star: Star) -> DataFrame:
    """Order rows, units and revenue per shipping weight class."""
    return priced_orders(star).groupBy("weight_class").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"))


def revenue_per_staff_by_store(star: Star) -> DataFrame:
    """Revenue per staff member of each store with sales."""
    stores = star.dim_store_details.select("store_code", "store_type", "country_code",
                                           "staff_numbers")
    g = (priced_orders(star).join(stores, "store_code")
         .groupBy("store_code", "store_type", "country_code", "staff_numbers")
         .agg(exact_sum("revenue").alias("revenue")))
    per = exact_ratio(F.col("revenue"), F.col("staff_numbers").cast("decimal(5,0)"))
    return g.withColumn("revenue_per_staff", per)


def available_vs_removed_revenue(star: Star) -> DataFrame:
    """Units and revenue from products still on sale versus removed ones."""
    return priced_orders(star).groupBy("still_available").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"))


def _monthly(star: Star) -> DataFrame:
    y = sf.whole_number("year")
    m = sf.whole_number("month")
    rows = dated_priced_orders(star).select(y.alias("year"), m.alias("month"), "revenue")
    return (rows.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
            .groupBy("year", "month").agg(exact_sum("revenue").alias("revenue")))


def monthly_revenue_change(star: Star) -> DataFrame:
    """Revenue per calendar month, the previous calendar month's revenue
    and the percentage change.  Each month hands its revenue to the month
    after it, so the sales are read once and gaps in the calendar give NULL
    rather than the last month with sales."""
    year, month, revenue = F.col("year"), F.col("month"), F.col("revenue")
    unknown = F.lit(None).cast(MONEY)
    own = F.struct(year, month, F.lit(True).alias("sold"), revenue, unknown.alias("previous_revenue"))
    after = F.struct((year + F.when(month == 12, 1).otherwise(0)).alias("year"),
                     (month % 12 + 1).alias("month"), F.lit(False).alias("sold"),
                     unknown.alias("revenue"), revenue.alias("previous_revenue"))
    m = (_monthly(star).select(F.explode(F.array(own, after)).alias("_m")).select("_m.*")
         .groupBy("year", "month").agg(F.max("sold").alias("sold"), F.max("revenue").alias("revenue"),
                                       F.max("previous_revenue").alias("previous_revenue")))
    pct = exact_ratio((F.col("revenue") - F.col("previous_revenue")) * F.lit(100),
                      F.col("previous_revenue"))
    return (m.where("sold")
            .select("year", "month", "revenue", "previous_revenue", pct.alias("change_pct"))
            .orderBy("year", "month"))


def running_revenue_by_year(star: Star) -> DataFrame:
    """Cumulative revenue within each year, month by month (the window runs
    over at most twelve rows per year)."""
    w = (Window.partitionBy("year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_monthly(star).withColumn("revenue_to_date", F.sum("revenue").over(w).cast(MONEY))
            .orderBy("year", "month"))


def revenue_by_store_opening_year(star: Star) -> DataFrame:
    """Stores grouped by the year they opened: stores with sales, order
    rows, units and exact revenue, to compare older and newer stores."""
    stores = star.dim_store_details.select(
        "store_code", F.year("opening_date").cast("int").alias("opening_year"))
    return (priced_orders(star).join(stores, "store_code").groupBy("opening_year")
            .agg(F.countDistinct("store_code").alias("stores"),
                 F.count(F.lit(1)).alias("order_rows"),
                 F.sum("product_quantity").cast("bigint").alias("units"),
                 exact_sum("revenue").alias("revenue"))
            .orderBy(F.asc_nulls_last("opening_year")))


def category_share_by_store_country(star: Star) -> DataFrame:
    """Each product category's revenue and its percentage of the revenue
    of its store country (rounded half away from zero; NULL when the
    country's revenue is 0 or NULL).  The share window is partitioned by
    country over at most one row per category."""
    stores = star.dim_store_details.select("store_code", "country_code")
    g = (priced_orders(star).join(stores, "store_code").groupBy("country_code", "category")
         .agg(exact_sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("country_code"))
    return g.withColumn("share_pct", exact_ratio(F.col("revenue") * F.lit(100), total))


# -- approximate answers ------------------------------------------------------

def _distinct_estimate(column: str, precision: int = 14) -> Column:
    """Estimated distinct values: a HyperLogLog sketch that counts small groups
    as they are and errs by about 0.8 % in large ones."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, precision))


def approx_distinct_buyers_by_month(star: Star) -> DataFrame:
    """Order rows and an estimate of distinct buyers per year-month."""
    dates = star.dim_date_times.select("date_uuid", "year", "month")
    return (star.orders_table.join(dates, "date_uuid").groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 _distinct_estimate("user_uuid").alias("approx_buyers")))


def approx_distinct_products_by_store(star: Star) -> DataFrame:
    """Order rows and an estimate of distinct products sold per store."""
    return star.orders_table.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("order_rows"),
        _distinct_estimate("product_code").alias("approx_products"))


def approx_quantity_quantiles_by_store_type(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of units per order row for
    each store type (rank error about 1/accuracy of the group)."""
    q = F.percentile_approx("product_quantity", [0.5, 0.95], accuracy)
    return (star.orders_table.join(_stores(star), "store_code").groupBy("store_type")
            .agg(F.count(F.lit(1)).alias("order_rows"), q.alias("_q"))
            .select("store_type", "order_rows", F.col("_q")[0].cast("smallint").alias("q50"),
                    F.col("_q")[1].cast("smallint").alias("q95")))


def approx_line_revenue_quantiles_by_category(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of order-line revenue per
    category, computed on exact integer pence."""
    rows = priced_orders(star).where(F.col("revenue").isNotNull())
    pence = (F.col("revenue") * 100).cast("bigint")
    q = F.percentile_approx(pence, [0.25, 0.5, 0.75, 0.99], accuracy)
    g = rows.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))

    def money(i: int) -> Column:
        return (F.col("_q")[i].cast("decimal(38,0)") / 100).cast(MONEY)

    return g.select("category", "lines", money(0).alias("q25"), money(1).alias("q50"),
                    money(2).alias("q75"), money(3).alias("q99"))


def approx_top_products_by_units(star: Star, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all units, and their units."""
    return heavy_hitters(star.orders_table, "product_code", "product_quantity",
                         min_share)


def sales_wide_table(star: Star) -> DataFrame:
    """Every fact row with its date, user, card, store and product
    attributes and line revenue (left joins: unmatched dimensions are NULL).

    Rows travel with packed keys and gain the widest attributes, those of the
    date, last.  They are then dealt by year, ready to be written that way.
    """
    packed = ("date_uuid", "user_uuid", "card_number")
    dims = {
        "product_code": star.dim_products.select("product_code", "category", "price_gbp"),
        "store_code": star.dim_store_details.select(
            "store_code", "store_type", F.col("country_code").alias("store_country")),
        "user_uuid": star.dim_users.select("user_uuid", F.col("country_code").alias("user_country")),
        "card_number": star.dim_card_details.select("card_number", "card_provider"),
        "date_uuid": star.dim_date_times.select("date_uuid", "year", "month", "day", "timestamp", "time_period"),
    }
    fact_cols = ["date_uuid", "user_uuid", "card_number", "store_code", "product_code",
                 "product_quantity"]
    wide = star.orders_table.select(fact_cols).withColumns({c: sf.packed_key(c) for c in packed})
    for key, dim in dims.items():
        wide = left_join(wide, dim.withColumn(key, sf.packed_key(key)) if key in packed else dim, key)
    wide = wide.hint("rebalance", F.col("year")).withColumns({c: sf.unpacked_key(c) for c in packed})
    return wide.select(*fact_cols, "year", "month", "day", "timestamp", "time_period",
                       "user_country", "card_provider", "store_type", "store_country",
                       "category", "price_gbp", line_revenue().alias("revenue"))


# -- reference SQL (DuckDB) over the star tables -----------------------------

_M = "::DECIMAL(38,2)"

_TS = ("CASE WHEN regexp_full_match(d.year, '[0-9]+') AND regexp_full_match(d.month, '[0-9]+') "
       "AND regexp_full_match(d.day, '[0-9]+') "
       "AND regexp_full_match(d.timestamp, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') "
       "THEN try_strptime(d.year || '-' || d.month || '-' || d.day || ' ' || d.timestamp, "
       "'%Y-%m-%d %H:%M:%S') END")

USER_LIFETIME_VALUE_SQL = f"""
SELECT o.user_uuid, count(*)::BIGINT AS order_rows, sum(o.product_quantity)::BIGINT AS units,
       sum({_REV}){_M} AS revenue, min({_TS})::TIMESTAMP AS first_sale,
       max({_TS})::TIMESTAMP AS last_sale
FROM {_DATED} WHERE o.user_uuid IS NOT NULL GROUP BY o.user_uuid
"""

REVENUE_BY_USER_COUNTRY_SQL = f"""
SELECT u.country_code, count(DISTINCT o.user_uuid)::BIGINT AS buyers, count(*)::BIGINT AS order_rows,
       round(sum({_REV}), 2){_M} AS revenue
FROM {_PRICED} JOIN dim_users u ON o.user_uuid = u.user_uuid
GROUP BY u.country_code ORDER BY sum({_REV}) DESC NULLS FIRST, u.country_code ASC NULLS LAST
"""

NEW_USERS_BY_JOIN_MONTH_SQL = """
SELECT country_code, year(join_date)::INT AS join_year, month(join_date)::INT AS join_month,
       count(*)::BIGINT AS new_users
FROM dim_users GROUP BY ALL ORDER BY join_year, join_month, country_code NULLS LAST
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_code, product_name, category, still_available FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM orders_table o WHERE o.product_code = p.product_code)
"""

STORES_WITHOUT_SALES_SQL = """
SELECT store_code, store_type, country_code, opening_date FROM dim_store_details s
WHERE NOT EXISTS (SELECT 1 FROM orders_table o WHERE o.store_code = s.store_code)
"""

USERS_WITHOUT_ORDERS_SQL = """
SELECT user_uuid, country_code, join_date FROM dim_users u
WHERE NOT EXISTS (SELECT 1 FROM orders_table o WHERE o.user_uuid = u.user_uuid)
"""

STORE_RANK_WITHIN_COUNTRY_SQL = f"""
WITH g AS (SELECT s.country_code, s.store_code, sum({_REV}){_M} AS revenue
           FROM {_PRICED} JOIN dim_store_details s ON o.store_code = s.store_code
           GROUP BY s.country_code, s.store_code)
SELECT *, (rank() OVER (PARTITION BY country_code ORDER BY revenue DESC NULLS LAST))::INT
       AS rank_in_country FROM g
"""

STORE_TYPE_MEAN_QUANTITY_SQL = """
SELECT s.store_type, count(*)::BIGINT AS order_rows, avg(o.product_quantity)::DOUBLE AS mean_quantity
FROM orders_table o JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY s.store_type
"""

REPEAT_BUYERS_BY_COUNTRY_SQL = """
WITH listed AS (SELECT u.country_code, o.user_uuid, count(*) AS n
                FROM orders_table o JOIN dim_users u ON o.user_uuid = u.user_uuid GROUP BY ALL),
per AS (SELECT country_code, sum(n) OVER (PARTITION BY user_uuid) AS n FROM listed)
SELECT country_code, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2) / count(*))::DOUBLE AS repeat_share
FROM per GROUP BY country_code
"""

SALE_DATE_SQL = ("CASE WHEN regexp_full_match(d.year, '[0-9]+') AND regexp_full_match(d.month, '[0-9]+') "
              "AND regexp_full_match(d.day, '[0-9]+') THEN "
              "try_strptime(d.year || '-' || d.month || '-' || d.day, '%Y-%m-%d')::DATE END")

TOP_SALES_DAYS_SQL = f"""
SELECT {SALE_DATE_SQL} AS sale_date, count(*)::BIGINT AS order_rows, sum({_REV}){_M} AS revenue
FROM {_DATED} WHERE {SALE_DATE_SQL} IS NOT NULL GROUP BY 1
ORDER BY revenue DESC NULLS FIRST, sale_date ASC LIMIT 10
"""

REVENUE_BY_STORE_SQL = f"""
SELECT o.store_code, count(*)::BIGINT AS order_rows, sum(o.product_quantity)::BIGINT AS units,
       sum({_REV}){_M} AS revenue FROM {_PRICED} GROUP BY o.store_code
"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT p.category, d.year, d.month, sum(o.product_quantity)::BIGINT AS units,
       sum({_REV}){_M} AS revenue FROM {_DATED} GROUP BY p.category, d.year, d.month
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT p.product_code, p.product_name, p.category, sum(o.product_quantity)::BIGINT AS units,
       sum({_REV}){_M} AS revenue FROM {_PRICED} GROUP BY p.product_code, p.product_name, p.category
ORDER BY revenue DESC NULLS FIRST, product_code NULLS LAST, product_name NULLS LAST,
         category NULLS LAST LIMIT 10
"""

REVENUE_BY_COUNTRY_YEAR_SQL = f"""
SELECT s.country_code, d.year, count(*)::BIGINT AS order_rows, round(sum({_REV}), 2){_M} AS revenue
FROM {_DATED} JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY s.country_code, d.year
"""

SALES_BY_TIME_PERIOD_SQL = f"""
SELECT d.time_period, count(*)::BIGINT AS order_rows, sum(o.product_quantity)::BIGINT AS units,
       sum({_REV}){_M} AS revenue FROM {_DATED} GROUP BY d.time_period
"""

SALES_BY_WEEKDAY_HOUR_BY_COUNTRY_SQL = f"""
WITH r AS (SELECT s.country_code, {_REV} AS rev, {_TS} AS ts
           FROM {_DATED} JOIN dim_store_details s ON o.store_code = s.store_code)
SELECT country_code, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, count(*)::BIGINT AS order_rows,
       sum(rev){_M} AS revenue FROM r WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

SALES_BY_WEEKDAY_HOUR_SQL = f"""
WITH r AS (SELECT {_REV} AS rev, {_TS} AS ts FROM {_DATED})
SELECT isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, count(*)::BIGINT AS order_rows,
       sum(rev){_M} AS revenue FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
"""

REVENUE_BY_CARD_PROVIDER_SQL = f"""
SELECT c.card_provider, count(*)::BIGINT AS order_rows, round(sum({_REV}), 2){_M} AS revenue
FROM {_PRICED} JOIN dim_card_details c ON o.card_number = c.card_number GROUP BY c.card_provider
ORDER BY sum({_REV}) DESC NULLS FIRST, c.card_provider ASC NULLS LAST
"""

UNITS_BY_WEIGHT_CLASS_SQL = f"""
SELECT p.weight_class, count(*)::BIGINT AS order_rows, sum(o.product_quantity)::BIGINT AS units,
       sum({_REV}){_M} AS revenue FROM {_PRICED} GROUP BY p.weight_class
"""

REVENUE_PER_STAFF_BY_STORE_SQL = f"""
WITH g AS (SELECT s.store_code, s.store_type, s.country_code, s.staff_numbers, sum({_REV}){_M} AS revenue
           FROM {_PRICED} JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY ALL)
SELECT *, ({_sql_ratio('revenue', 'staff_numbers')}){_M} AS revenue_per_staff FROM g
"""

AVAILABLE_VS_REMOVED_REVENUE_SQL = f"""
SELECT p.still_available, count(*)::BIGINT AS order_rows, sum(o.product_quantity)::BIGINT AS units,
       sum({_REV}){_M} AS revenue FROM {_PRICED} GROUP BY p.still_available
"""

_MONTHLY = f"""
SELECT d.year::INT AS year, d.month::INT AS month, sum({_REV}){_M} AS revenue FROM {_DATED}
WHERE regexp_full_match(d.year, '[0-9]+') AND regexp_full_match(d.month, '[0-9]+')
  AND d.month::INT BETWEEN 1 AND 12 GROUP BY 1, 2
"""

MONTHLY_REVENUE_CHANGE_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT m.year, m.month, m.revenue, p.revenue AS previous_revenue,
       ({_sql_ratio('(m.revenue - p.revenue) * 100', 'p.revenue')}){_M} AS change_pct
FROM m LEFT JOIN m p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
ORDER BY m.year, m.month
"""

RUNNING_REVENUE_BY_YEAR_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT year, month, revenue, (sum(revenue) OVER (PARTITION BY year ORDER BY month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)){_M} AS revenue_to_date
FROM m ORDER BY year, month
"""

SALES_WIDE_TABLE_SQL = f"""
SELECT o.date_uuid, o.user_uuid, o.card_number, o.store_code, o.product_code, o.product_quantity,
       d.year, d.month, d.day, d.timestamp, d.time_period, u.country_code AS user_country,
       c.card_provider, s.store_type, s.country_code AS store_country, p.category, p.price_gbp,
       ({_REV}){_M} AS revenue
FROM orders_table o LEFT JOIN dim_date_times d ON o.date_uuid = d.date_uuid
LEFT JOIN dim_users u ON o.user_uuid = u.user_uuid
LEFT JOIN dim_card_details c ON o.card_number = c.card_number
LEFT JOIN dim_store_details s ON o.store_code = s.store_code
LEFT JOIN dim_products p ON o.product_code = p.product_code
"""

REVENUE_BY_STORE_OPENING_YEAR_SQL = f"""
SELECT year(s.opening_date)::INT AS opening_year, count(DISTINCT o.store_code)::BIGINT AS stores,
       count(*)::BIGINT AS order_rows, sum(o.product_quantity)::BIGINT AS units,
       sum({_REV}){_M} AS revenue
FROM {_PRICED} JOIN dim_store_details s ON o.store_code = s.store_code
GROUP BY 1 ORDER BY opening_year NULLS LAST
"""

CATEGORY_SHARE_BY_STORE_COUNTRY_SQL = f"""
WITH g AS (SELECT s.country_code, p.category, sum({_REV}){_M} AS revenue
           FROM {_PRICED} JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY ALL),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY country_code) AS country_total FROM g)
SELECT country_code, category, revenue,
       ({_sql_ratio('revenue * 100', 'country_total')}){_M} AS share_pct FROM t
"""
