"""What buyers do over time, what they buy together, and which accounts are one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import functions as sf
from starmart.operators.analytics import exact_ratio
from starmart.operators.graph import linked_groups
from starmart.operators.transforms import join_spread
from starmart.plans.insights import SALE_DATE_SQL
from starmart.plans.star import Star

#: Products of one buyer that a task pairs with that buyer's other products.
BASKET_PART = 1000


def dated_orders(star: Star) -> DataFrame:
    """Fact rows joined to their date row, with a valid ``sale_date``."""
    dates = star.dim_date_times.select("date_uuid", sf.sale_date("year", "month", "day").alias("sale_date"))
    return star.orders_table.join(dates.where(F.col("sale_date").isNotNull()), "date_uuid")


def also_bought_products(star: Star, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most of its buyers also bought.

    A buyer counts once for a pair of products, however often they bought them.
    The products of a buyer with a very large basket are dealt over several tasks.
    """
    baskets = (star.orders_table.select("user_uuid", "product_code").na.drop().distinct()
               .withColumn("_parts", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("user_uuid")) / BASKET_PART)))
    left = baskets.select("user_uuid", F.col("product_code").alias("a"),
                          F.pmod(F.xxhash64("product_code"), F.col("_parts")).alias("_part"))
    right = baskets.select("user_uuid", F.col("product_code").alias("b"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    pairs = (left.join(right, ["user_uuid", "_part"]).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_buyers")))
    ways = F.array(F.struct(F.col("a").alias("product_code"), F.col("b").alias("also_bought")),
                   F.struct(F.col("b").alias("product_code"), F.col("a").alias("also_bought")))
    best = Window.partitionBy("product_code").orderBy(F.desc("common_buyers"), "also_bought")
    return (pairs.select(F.explode(ways).alias("_pair"), "common_buyers")
            .select("_pair.*", "common_buyers")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("product_code", "position", "also_bought", "common_buyers"))


def buyer_retention_by_cohort(star: Star) -> DataFrame:
    """Of the buyers won in each month, how many buy again in each later month.

    A buyer's cohort is the month of their first sale.  All of them buy in that
    month, so its count of active buyers is the cohort's size.
    """
    months = (dated_orders(star).where(F.col("user_uuid").isNotNull())
              .select("user_uuid", F.trunc("sale_date", "month").alias("_month")).distinct())
    first = F.min("_month").over(Window.partitionBy("user_uuid"))
    later = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    active = (months.withColumn("cohort_month", first)
              .groupBy("cohort_month", later.cast("int").alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_buyers")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_buyers", size).select(
        "cohort_month", "months_later", "cohort_buyers", "active_buyers",
        exact_ratio(F.col("active_buyers") * 100, F.col("cohort_buyers")).alias("retention_pct"))


def linked_customer_accounts(star: Star) -> DataFrame:
    """Accounts that share a card, an e-mail address or a phone number, directly
    or through other accounts, as one customer named by its smallest account.

    Accounts that share a value are all linked to the smallest of them, which
    joins them without listing every pair.  NULL and empty values link nothing.
    """
    email = F.translate("email_address", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    users, orders = star.dim_users, star.orders_table
    marks = users.select("user_uuid", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), email.alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone_number").alias("value")))).alias("_mark")
    ).select("user_uuid", "_mark.*").unionByName(
        orders.select("user_uuid", F.lit("card").alias("kind"), F.col("card_number").alias("value")))
    marks = marks.where("user_uuid is not null and value <> ''").distinct()
    shared = (marks.groupBy("kind", "value").agg(F.min("user_uuid").alias("first"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    links = join_spread(marks, shared, ["kind", "value"], "user_uuid").select(
        F.col("first").alias("a"), F.col("user_uuid").alias("b"))
    groups = linked_groups(links)
    sized = join_spread(groups, groups.groupBy("group").agg(F.count(F.lit(1)).alias("_n")), ["group"], "node")
    accounts = users.select("user_uuid").unionByName(orders.select("user_uuid")).na.drop().distinct()
    return accounts.join(sized, accounts["user_uuid"] == sized["node"], "left").select(
        "user_uuid", F.coalesce("group", "user_uuid").alias("customer_id"),
        F.coalesce("_n", F.lit(1).cast("long")).alias("linked_accounts"))


# -- reference SQL (DuckDB) over the star tables -----------------------------

ALSO_BOUGHT_PRODUCTS_SQL = """
SELECT product_code, position::INT AS position, also_bought, common_buyers FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY common_buyers DESC, also_bought) AS position
  FROM (SELECT a.product_code, b.product_code AS also_bought, count(DISTINCT user_uuid)::BIGINT AS common_buyers
        FROM (SELECT DISTINCT user_uuid, product_code FROM orders_table) a
        JOIN (SELECT DISTINCT user_uuid, product_code FROM orders_table) b USING (user_uuid)
        WHERE a.product_code <> b.product_code GROUP BY ALL))
WHERE position <= 5
"""

BUYER_RETENTION_BY_COHORT_SQL = f"""
WITH s AS (SELECT DISTINCT o.user_uuid, date_trunc('month', {SALE_DATE_SQL})::DATE AS m
           FROM orders_table o JOIN dim_date_times d ON o.date_uuid = d.date_uuid
           WHERE o.user_uuid IS NOT NULL AND {SALE_DATE_SQL} IS NOT NULL),
c AS (SELECT user_uuid, min(m) AS cohort_month FROM s GROUP BY user_uuid),
n AS (SELECT cohort_month, count(*) AS cohort_buyers FROM c GROUP BY cohort_month),
a AS (SELECT cohort_month, m, count(*)::BIGINT AS active_buyers FROM s JOIN c USING (user_uuid) GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, m)::INT AS months_later, cohort_buyers, active_buyers,
       (((active_buyers * 20000 + cohort_buyers) // (2 * cohort_buyers))::DECIMAL(36,0) * 0.01)::DECIMAL(38,2)
       AS retention_pct
FROM a JOIN n USING (cohort_month)
"""

LINKED_CUSTOMER_ACCOUNTS_SQL = """
SELECT * FROM (WITH RECURSIVE marks AS (
  SELECT DISTINCT user_uuid, kind, value FROM (
    SELECT user_uuid, 'email' AS kind, translate(email_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS value FROM dim_users
    UNION ALL SELECT user_uuid, 'phone', phone_number FROM dim_users
    UNION ALL SELECT user_uuid, 'card', card_number FROM orders_table)
  WHERE user_uuid IS NOT NULL AND value <> ''),
links AS (SELECT DISTINCT a.user_uuid AS a, b.user_uuid AS b FROM marks a JOIN marks b USING (kind, value)),
accounts AS (SELECT DISTINCT user_uuid FROM (SELECT user_uuid FROM dim_users UNION ALL
             SELECT user_uuid FROM orders_table) WHERE user_uuid IS NOT NULL),
reach(a, b) AS (SELECT user_uuid, user_uuid FROM accounts
                UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS user_uuid, min(b) AS customer_id, count(*)::BIGINT AS linked_accounts FROM reach GROUP BY a)
"""
