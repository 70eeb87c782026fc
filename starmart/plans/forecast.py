"""Monthly order forecasts per product category, tested on the latest year."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpointed
from starmart.plans.customers import dated_orders
from starmart.plans.star import Star

log = logging.getLogger(__name__)


def monthly_category_orders(star: Star) -> DataFrame:
    """Order rows per category and month, months numbered from year 0."""
    products = star.dim_products.select("product_code", "category")
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    return (dated_orders(star).join(products, "product_code").groupBy("category", month.alias("month_no"))
            .agg(F.count(F.lit(1)).alias("order_rows")))


def forecast_months(counts: DataFrame, first: int) -> DataFrame:
    """Expected order rows of each category in the 12 months from ``first`` on.

    Single categories are noisy, so the course of the year comes from all of them
    together: each calendar month's mean share of its year over the three years
    before.  The yearly total goes on by its last change, and each category keeps
    its share of the last two years.  The forecast is the median of a count with
    that mean, which has the least absolute error.  Only months before ``first``
    are used.
    ``plain`` is the count of the same month a year earlier.
    """
    years_ago = F.ceil((F.lit(first) - F.col("month_no")) / 12).cast("int")
    past = counts.where(F.col("month_no") < first).withColumn("ago", years_ago)
    total = lambda n: F.coalesce(F.sum(F.when(F.col("ago") == n, F.col("order_rows"))), F.lit(0))
    level = past.agg(total(1).alias("last"), total(2).alias("before")).select(
        F.when(F.col("before") > 0, F.greatest(2 * F.col("last") - F.col("before"), F.lit(0)))
        .otherwise(F.col("last")).alias("level"))
    by_month = past.where("ago <= 3").groupBy("ago", (F.col("month_no") % 12).alias("m")).agg(
        F.sum("order_rows").alias("n"))
    of_year = by_month.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("ago")))
    years = F.size(F.collect_set("ago").over(Window.partitionBy(F.lit(1))))
    season = of_year.withColumn("years", years).groupBy("m").agg((F.sum("share") / F.max("years")).alias("season"))
    recent = past.where("ago <= 2").groupBy("category").agg(F.sum("order_rows").alias("n"))
    weight = recent.select("category", (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1)))).alias("weight"))
    year = counts.select("category").distinct().withColumn(
        "month_no", F.explode(F.sequence(F.lit(first), F.lit(first + 11)))).withColumn("m", F.col("month_no") % 12)
    plain = past.select("category", (F.col("month_no") + 12).alias("month_no"), F.col("order_rows").alias("plain"))
    return (year.join(weight, "category", "left").join(season, "m", "left")
            .join(F.broadcast(level), F.lit(True), "left").join(plain, ["category", "month_no"], "left")
            .withColumn("mean", F.col("level") * F.col("season") * F.col("weight"))
            .select("category", "month_no",
                    F.when(F.col("mean") > 0, F.greatest(F.floor(F.col("mean") + 1 / 3 - 0.02 / F.col("mean")), F.lit(0)))
                    .otherwise(0).cast("double").alias("forecast"), F.coalesce("plain", F.lit(0)).alias("plain")))


def better_repeated(counts: DataFrame, first: int) -> DataFrame:
    """Categories whose course in the 12 months before ``first`` was closer to
    their own year before than to a forecast: they have seasons of their own."""
    year = F.col("month_no").between(first - 12, first - 1)
    actual = counts.where(year)
    tried = forecast_months(counts.where(F.col("month_no") < first), first - 12).join(actual, ["category", "month_no"], "left")
    off = lambda c: F.sum(F.abs(F.col(c) - F.coalesce("order_rows", F.lit(0))))
    return tried.groupBy("category").agg(off("forecast").alias("own"), off("plain").alias("repeated")).where(
        "repeated < own").select("category", F.lit(True).alias("repeats"))


def forecast_category_orders(star: Star) -> DataFrame:
    """Forecast and actual order rows per category for the latest 12 months.

    Categories that repeated themselves better than they could be forecast the
    year before get the count of the same month a year earlier.  Logs the summed error beside that of repeating the year before.
    """
    counts = checkpointed(monthly_category_orders(star))
    last = counts.agg(F.max("month_no")).first()[0]
    first = (last or 0) - 11
    actual = counts.where(F.col("month_no") >= first)
    rows = forecast_months(counts, first).join(actual, ["category", "month_no"], "left").withColumn(
        "order_rows", F.coalesce("order_rows", F.lit(0).cast("long")))
    rows = rows.join(better_repeated(counts, first), "category", "left").withColumn(
        "forecast", F.when(F.col("repeats"), F.col("plain").cast("double")).otherwise(F.col("forecast")))
    error = rows.agg(F.sum(F.abs(F.col("forecast") - F.col("order_rows"))).alias("own"),
                     F.sum(F.abs(F.col("plain") - F.col("order_rows"))).alias("plain")).first()
    log.warning("forecast error over 12 months: %s order rows; repeating the year before: %s", error.own, error.plain)
    return rows.select("category", F.floor(F.col("month_no") / 12).cast("int").alias("year"),
                       (F.col("month_no") % 12 + 1).cast("int").alias("month"), "order_rows", "forecast")
