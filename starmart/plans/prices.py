"""Product prices over time, from the listings of past loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import functions as sf
from starmart.operators.analytics import MONEY, exact_sum
from starmart.plans.customers import dated_orders
from starmart.plans.insights import SALE_DATE_SQL
from starmart.plans.star import Star


def product_price_history(listings: DataFrame) -> DataFrame:
    """Periods in which each product kept one price.

    The last listing of a product in a load counts.  A period runs until the day
    before the price changes; loads without the product end no period.
    """
    priced = listings.select("listing_id", "loaded_on", "product_code",
                             sf.parse_price("product_price").alias("price_gbp")).na.drop(
                                 subset=["product_code", "price_gbp"])
    days = priced.groupBy("product_code", "loaded_on").agg(F.max_by("price_gbp", "listing_id").alias("price_gbp"))
    w = Window.partitionBy("product_code").orderBy("loaded_on")
    starts = days.withColumn("previous_price", F.lag("price_gbp").over(w)).where(
        "previous_price is null or previous_price <> price_gbp")
    return starts.select("product_code", F.col("loaded_on").alias("valid_from"),
                         F.date_sub(F.lead("loaded_on").over(w), 1).alias("valid_to"),
                         "price_gbp", "previous_price")


def revenue_at_sale_day_price(star: Star, listings: DataFrame) -> DataFrame:
    """Revenue per month at the price of the day of sale and at the last price.

    Sales are added up per product and day before they meet the prices; each
    product's periods, at most one per past load, travel as one array.
    """
    sales = dated_orders(star).groupBy("product_code", "sale_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").cast("decimal(20,0)").alias("_units"))
    period = F.struct("valid_from", "valid_to", "price_gbp")
    prices = product_price_history(listings).groupBy("product_code").agg(
        F.collect_list(period).alias("_periods"), F.max_by("price_gbp", "valid_from").alias("_now"))
    day = F.col("sale_date")
    then = F.get(F.filter("_periods", lambda p: (p["valid_from"] <= day) & (
        p["valid_to"].isNull() | (day <= p["valid_to"]))), F.lit(0))["price_gbp"]
    rows = sales.join(prices, "product_code", "left").withColumn("_then", then)
    return rows.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.sum("_rows").alias("order_rows"),
        F.sum(F.when(F.col("_then").isNull(), F.col("_rows")).otherwise(0)).alias("unpriced_rows"),
        exact_sum((F.col("_units") * F.col("_then")).cast(MONEY)).alias("revenue_then"),
        exact_sum(F.when(F.col("_then").isNotNull(), (F.col("_units") * F.col("_now")).cast(MONEY))).alias("revenue_now"))


# -- reference SQL (DuckDB) over the raw listings and the star ----------------

PRODUCT_PRICE_HISTORY_SQL = """
WITH p AS (
  SELECT listing_id, loaded_on, product_code, round(replace(product_price, '£', '')::DECIMAL(38,18), 2)::DECIMAL(12,2)
         AS price_gbp
  FROM product_price_listings WHERE product_code IS NOT NULL
    AND regexp_full_match(replace(product_price, '£', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
d AS (SELECT product_code, loaded_on, arg_max(price_gbp, listing_id) AS price_gbp FROM p GROUP BY ALL),
s AS (SELECT *, lag(price_gbp) OVER (PARTITION BY product_code ORDER BY loaded_on) AS previous_price FROM d)
SELECT product_code, loaded_on AS valid_from,
       (lead(loaded_on) OVER (PARTITION BY product_code ORDER BY loaded_on) - 1)::DATE AS valid_to,
       price_gbp, previous_price
FROM s WHERE previous_price IS NULL OR previous_price <> price_gbp
"""

REVENUE_AT_SALE_DAY_PRICE_SQL = f"""
WITH h AS ({PRODUCT_PRICE_HISTORY_SQL}),
s AS (SELECT o.product_code, o.product_quantity AS q, {SALE_DATE_SQL} AS day
      FROM orders_table o JOIN dim_date_times d ON o.date_uuid = d.date_uuid WHERE {SALE_DATE_SQL} IS NOT NULL)
SELECT year(day)::INT AS year, month(day)::INT AS month, count(*)::BIGINT AS order_rows,
       count(*) FILTER (WHERE h.price_gbp IS NULL)::BIGINT AS unpriced_rows,
       sum(q * h.price_gbp)::DECIMAL(38,2) AS revenue_then,
       sum(q * n.price_gbp) FILTER (WHERE h.price_gbp IS NOT NULL)::DECIMAL(38,2) AS revenue_now
FROM s LEFT JOIN h ON s.product_code = h.product_code AND day >= h.valid_from
                   AND (h.valid_to IS NULL OR day <= h.valid_to)
LEFT JOIN h n ON s.product_code = n.product_code AND n.valid_to IS NULL
GROUP BY 1, 2
"""
