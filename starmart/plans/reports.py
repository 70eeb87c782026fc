"""Business reports over the star schema.

Each report takes a :class:`~starmart.plans.star.Star` and returns a
DataFrame.  Joins are inner equi-joins on exact text, so a fact row counts
once per matching dimension row and NULL keys match nothing.  Revenue is
quantity times the product's current unit price, kept as an exact
decimal; a NULL price adds nothing.  Orderings state their NULL placement
and break ties on the group keys, so every limit is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import functions as sf
from starmart.config import checkpointed
from starmart.operators.analytics import (
    MONEY, exact_sum, filtered_join, line_revenue, previous_instant, share_of_total,
    star_join, top_k,
)
from starmart.plans.star import Star


# -- shared join shapes -----------------------------------------------------

def priced_orders(star: Star) -> DataFrame:
    """Fact rows joined to their product, with line ``revenue``."""
    products = star.dim_products.select(
        "product_code", "price_gbp", "category", "product_name",
        "weight_class", "still_available")
    return star_join(star.orders_table, (products, "product_code")) \
        .withColumn("revenue", line_revenue())


def dated_priced_orders(star: Star) -> DataFrame:
    """Priced fact rows joined to their date-dimension row."""
    dates = star.dim_date_times.select("date_uuid", "year", "month", "day",
                                       "timestamp", "time_period")
    return star_join(priced_orders(star), (dates, "date_uuid"))


def _stores(star: Star) -> DataFrame:
    return star.dim_store_details.select("store_code", "store_type", "country_code",
                                         "locality", "staff_numbers")


# -- the nine core reports --------------------------------------------------

def stores_by_country(star: Star) -> DataFrame:
    """Stores per country code, largest first; the web store is the NULL group."""
    return (star.dim_store_details.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("total_no_stores"))
            .select(F.col("country_code").alias("country"), "total_no_stores")
            .orderBy(F.desc("total_no_stores"), F.asc_nulls_last("country")))


def top_localities(star: Star, k: int = 7) -> DataFrame:
    """The ``k`` localities with the most stores."""
    counts = (star.dim_store_details.groupBy("locality")
              .agg(F.count(F.lit(1)).alias("total_no_stores")))
    return top_k(counts, k, [F.desc("total_no_stores"), F.asc_nulls_last("locality")])


def top_sales_months(star: Star, k: int = 7) -> DataFrame:
    """The ``k`` calendar months with the most revenue, all years pooled."""
    g = (dated_priced_orders(star).groupBy("month")
         .agg(exact_sum("revenue").alias("total_sales")))
    return top_k(g, k, [F.desc_nulls_first("total_sales"), F.asc_nulls_last("month")]) \
        .select("total_sales", "month")


def sales_by_channel(star: Star) -> DataFrame:
    """Order rows and units through the web store versus offline stores."""
    return (star.orders_table
            .groupBy(sf.sales_channel("store_code").alias("location"))
            .agg(F.count(F.lit(1)).alias("number_of_sales"),
                 F.sum("product_quantity").cast("bigint").alias("product_quantity_count"))
            .select("number_of_sales", "product_quantity_count", "location"))


def sales_share_by_store_type(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` store types with the most revenue and each one's
    percentage of all revenue (taken before the cut), rounded to pence."""
    g = (priced_orders(star).join(_stores(star), "store_code")
         .groupBy("store_type").agg(exact_sum("revenue").alias("_sum")))
    shared = share_of_total(g, "_sum", "percentage_total")
    best = top_k(shared, k, [F.desc_nulls_first("_sum"), F.asc_nulls_last("store_type")])
    return best.select("store_type", F.round("_sum", 2).cast(MONEY).alias("total_sales"),
                       "percentage_total")


def top_sales_year_months(star: Star, k: int = 11) -> DataFrame:
    """The ``k`` best (year, month) pairs across all years."""
    g = (dated_priced_orders(star).groupBy("year", "month")
         .agg(exact_sum("revenue").alias("_sum")))
    best = top_k(g, k, [F.desc_nulls_first("_sum"), F.asc_nulls_last("year"),
                        F.asc_nulls_last("month")])
    return best.select(F.round("_sum", 2).cast(MONEY).alias("total_sales"), "year", "month")


def staff_by_country(star: Star) -> DataFrame:
    """Total staff per country code, largest first; web staff are the NULL group."""
    return (star.dim_store_details.groupBy("country_code")
            .agg(F.sum("staff_numbers").cast("bigint").alias("total_staff_numbers"))
            .select("total_staff_numbers", "country_code")
            .orderBy(F.desc_nulls_first("total_staff_numbers"),
                     F.asc_nulls_last("country_code")))


def country_sales_by_store_type(star: Star, country: str = "DE") -> DataFrame:
    """Revenue per store type among one country's stores, smallest first."""
    g = (filtered_join(priced_orders(star), _stores(star), "store_code",
                       F.col("country_code") == country)
         .groupBy("store_type", "country_code").agg(exact_sum("revenue").alias("_sum")))
    return (g.orderBy(F.asc_nulls_last("_sum"), F.asc_nulls_last("store_type"))
            .select(F.round("_sum", 2).cast(MONEY).alias("total_sales"),
                    "store_type", "country_code"))


# -- sale instants and the gaps between them --------------------------------

def sale_instants(star: Star) -> DataFrame:
    """(date_uuid, year, ts) for every date row with a valid sale instant."""
    d = star.dim_date_times
    ts = sf.sale_instant("year", "month", "day", "timestamp")
    return d.select("date_uuid", ts.alias("ts")).where(F.col("ts").isNotNull())


def _year_gap_totals(star: Star) -> DataFrame:
    """Per year: instants, the summed gaps (ms) and the gap count.

    The gaps of a year sum to its last instant minus the last instant of
    the previous year that has sales (its own first instant for the
    earliest year), so per-year min, max and count suffice: one partial
    aggregation, then a window over at most one row per calendar year.
    """
    return year_gap_totals(year_instant_stats(sale_instants(star)))


def year_instant_stats(instants: DataFrame) -> DataFrame:
    """(_y, _min, _max, _n): first and last instant and count per year."""
    return (instants.groupBy(F.year("ts").alias("_y"))
            .agg(F.min("ts").alias("_min"), F.max("ts").alias("_max"),
                 F.count(F.lit(1)).alias("_n")))


def year_gap_totals(per_year: DataFrame) -> DataFrame:
    """Summed gaps and gap counts per year from per-year instant stats."""
    w = Window.orderBy("_y")
    prev_max = F.lag("_max").over(w)
    first = prev_max.isNull()
    return per_year.select(
        "_y", "_n",
        F.when(first, sf.time_between("_min", "_max"))
        .otherwise(sf.time_between(prev_max, F.col("_max"))).alias("_sum_ms"),
        F.when(first, F.col("_n") - 1).otherwise(F.col("_n")).alias("_gaps"),
    )


def _div(a, b):
    """Exact integer quotient (gaps are never negative)."""
    return F.call_function("div", a, b)


def sales_gap_by_year_all(star: Star) -> DataFrame:
    """Every year with a sale: floored mean gap (ms) and its label."""
    return mean_gaps(_year_gap_totals(star))


def mean_gaps(t: DataFrame) -> DataFrame:
    """year, mean_gap_ms and its label from per-year gap totals."""
    mean = F.when(F.col("_gaps") > 0, _div(F.col("_sum_ms"), F.col("_gaps")))
    return t.select(
        F.col("_y").cast("string").alias("year"),
        mean.cast("bigint").alias("mean_gap_ms"),
    ).withColumn("actual_time_taken", sf.format_duration("mean_gap_ms"))


def sales_gap_by_year(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` years with the longest mean time between one sale and the
    sale just before it (in the whole history), in ms and as a label."""
    return top_k(sales_gap_by_year_all(star), k,
                 [F.desc_nulls_first("mean_gap_ms"), F.asc("year")])


def distinct_instant_gaps(star: Star) -> DataFrame:
    """One row per distinct sale instant with the previous distinct instant."""
    distinct = sale_instants(star).groupBy("ts").agg(F.min("date_uuid").alias("first_uuid"),
                                                     F.count(F.lit(1)).alias("copies"))
    return previous_instant(distinct, "ts", "prev_ts")


def sales_gap_by_year_compat(star: Star, k: int = 5) -> DataFrame:
    """The sale-gap report with the original label, which leaves the mean
    gap's whole days out of the hours and counts the seconds inside the
    milliseconds; NULL means leave blank numbers.  The whole days are the
    floored mean of each gap's whole days."""
    gaps = distinct_instant_gaps(star).where(F.col("prev_ts").isNotNull())
    days = (gaps.groupBy(F.year("ts").alias("_y"))
            .agg(F.sum(_div(sf.time_between("prev_ts", "ts"),
                            F.lit(86400000))).alias("_days")))
    t = _year_gap_totals(star).join(days, "_y", "left")
    mean = F.when(F.col("_gaps") > 0, _div(F.col("_sum_ms"), F.col("_gaps")))
    whole_days = F.when(F.col("_gaps") > 0,
                        _div(F.coalesce(F.col("_days"), F.lit(0)), F.col("_gaps")))
    out = t.select(F.col("_y").cast("string").alias("year"),
                   mean.cast("bigint").alias("mean_gap_ms"),
                   whole_days.alias("_whole_days"))
    out = out.withColumn("actual_time_taken",
                         sf.format_duration_compat("mean_gap_ms", "_whole_days"))
    return top_k(out, k, [F.desc_nulls_first("mean_gap_ms"), F.asc("year")]) \
        .select("year", "mean_gap_ms", "actual_time_taken")


_CHUNK = 1_000_000


def sale_gaps_per_sale(star: Star) -> DataFrame:
    """Every sale with the instant of the sale just before it in the whole
    history (ordered by instant, then date_uuid with NULL last) and the
    gap in whole milliseconds.

    Identical (instant, uuid) rows are counted, not carried: within one
    instant only the first uuid's first copy has a gap to an earlier
    instant, every other row has a gap of 0.  Copies are regenerated in
    chunks spread over the cluster, so one hot instant never lands whole
    in a single task.
    """
    # The counted keys and their matched instants feed several branches;
    # each is checkpointed once so the cleaned date rows are computed once
    # and a lost executor never forces the whole lineage to rerun.
    keys = checkpointed(
        sale_instants(star).groupBy("ts", "date_uuid").agg(F.count(F.lit(1)).alias("n")))
    distinct = keys.groupBy("ts").agg(F.min("date_uuid").alias("first_uuid"))
    per_ts = previous_instant(distinct, "ts", "prev_ts").select("ts", "first_uuid", "prev_ts")
    k = checkpointed(keys.join(per_ts, "ts"))
    is_first = F.col("date_uuid").eqNullSafe(F.col("first_uuid"))
    lead_rows = k.where(is_first).select(
        "date_uuid", F.col("ts").alias("sale_ts"), F.col("prev_ts").alias("previous_sale_ts"),
        sf.time_between("prev_ts", "ts").alias("gap_ms"))
    rest = k.select("date_uuid", "ts",
                    (F.col("n") - F.when(is_first, 1).otherwise(0)).alias("_m")) \
        .where(F.col("_m") > 0)
    chunks = rest.select(
        "date_uuid", "ts", "_m",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / _CHUNK).cast("int")))
        .alias("_c"))
    sized = chunks.select("date_uuid", "ts", "_c",
                          F.least(F.lit(_CHUNK), F.col("_m") - F.col("_c") * _CHUNK).alias("_size"))
    # Runs of copies are spread by chunk before they are expanded.
    zero_gap = sized.repartition("date_uuid", "ts", "_c").select(
        "date_uuid", F.col("ts").alias("sale_ts"), F.col("ts").alias("previous_sale_ts"),
        F.lit(0).cast("bigint").alias("gap_ms"),
        F.explode(F.array_repeat(F.lit(0), F.col("_size").cast("int"))).alias("_x")
    ).drop("_x")
    return lead_rows.unionByName(zero_gap)


CORE_REPORTS = {
    "stores_by_country": stores_by_country,
    "top_localities": top_localities,
    "top_sales_months": top_sales_months,
    "sales_by_channel": sales_by_channel,
    "sales_share_by_store_type": sales_share_by_store_type,
    "top_sales_year_months": top_sales_year_months,
    "staff_by_country": staff_by_country,
    "country_sales_by_store_type": country_sales_by_store_type,
    "sales_gap_by_year": sales_gap_by_year,
}


def run_all_reports(star: Star) -> dict[str, DataFrame]:
    """The nine business reports over one star, by name."""
    return {name: fn(star) for name, fn in CORE_REPORTS.items()}


def reports_as_rows(reports_by_name: dict[str, DataFrame]) -> DataFrame:
    """All reports in one frame: (report, position, row as JSON text),
    position being the row's place in the report's own order."""
    parts = []
    for name, df in reports_by_name.items():
        cols = df.columns
        numbered = df.withColumn("_pos", F.monotonically_increasing_id())
        w = Window.orderBy("_pos")
        parts.append(numbered.select(
            F.lit(name).alias("report"),
            F.row_number().over(w).cast("int").alias("position"),
            F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- reference SQL (DuckDB) over the star tables -----------------------------
# Used by the tests as an independent statement of each report.

_REV = "o.product_quantity * p.price_gbp"
_PRICED = ("orders_table o JOIN dim_products p ON o.product_code = p.product_code")
_DATED = _PRICED + " JOIN dim_date_times d ON o.date_uuid = d.date_uuid"


def _sql_ratio(x: str, y: str) -> str:
    """x / y half away from zero at 2 places, exactly, for 2-place decimals."""
    xi = f"(({x}) * 100)::HUGEINT"
    yi = f"(({y}) * 100)::HUGEINT"
    q = f"((abs({xi}) * 200 + abs({yi})) // (2 * abs({yi})))"
    return (f"CASE WHEN {yi} <> 0 THEN ((CASE WHEN ({xi} < 0) <> ({yi} < 0) AND {xi} <> 0 "
            f"THEN -1 ELSE 1 END) * {q})::DECIMAL(38,0) / 100 END")


STORES_BY_COUNTRY_SQL = """
SELECT country_code AS country, count(*)::BIGINT AS total_no_stores FROM dim_store_details
GROUP BY country_code ORDER BY total_no_stores DESC, country ASC NULLS LAST
"""

TOP_LOCALITIES_SQL = """
SELECT locality, count(*)::BIGINT AS total_no_stores FROM dim_store_details
GROUP BY locality ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 7
"""

TOP_SALES_MONTHS_SQL = f"""
SELECT sum({_REV})::DECIMAL(38,2) AS total_sales, d.month FROM {_DATED}
GROUP BY d.month ORDER BY total_sales DESC NULLS FIRST, d.month ASC NULLS LAST LIMIT 7
"""

SALES_BY_CHANNEL_SQL = """
SELECT count(*)::BIGINT AS number_of_sales, sum(product_quantity)::BIGINT AS product_quantity_count,
       CASE WHEN starts_with(store_code, 'WEB') THEN 'Web' ELSE 'Offline' END AS location
FROM orders_table GROUP BY location
"""

SALES_SHARE_BY_STORE_TYPE_SQL = f"""
WITH g AS (
  SELECT s.store_type, sum({_REV}) AS total FROM {_PRICED}
  JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY s.store_type),
t AS (SELECT g.*, sum(total) OVER () AS grand FROM g)
SELECT store_type, round(total, 2)::DECIMAL(38,2) AS total_sales,
       ({_sql_ratio('total * 100', 'grand')})::DECIMAL(38,2) AS percentage_total
FROM t ORDER BY total DESC NULLS FIRST, store_type ASC NULLS LAST LIMIT 5
"""

TOP_SALES_YEAR_MONTHS_SQL = f"""
SELECT round(sum({_REV}), 2)::DECIMAL(38,2) AS total_sales, d.year, d.month FROM {_DATED}
GROUP BY d.year, d.month
ORDER BY sum({_REV}) DESC NULLS FIRST, d.year ASC NULLS LAST, d.month ASC NULLS LAST LIMIT 11
"""

STAFF_BY_COUNTRY_SQL = """
SELECT sum(staff_numbers)::BIGINT AS total_staff_numbers, country_code FROM dim_store_details
GROUP BY country_code ORDER BY total_staff_numbers DESC NULLS FIRST, country_code ASC NULLS LAST
"""

COUNTRY_SALES_BY_STORE_TYPE_SQL = f"""
SELECT round(sum({_REV}), 2)::DECIMAL(38,2) AS total_sales, s.store_type, s.country_code
FROM {_PRICED} JOIN dim_store_details s ON o.store_code = s.store_code AND s.country_code = 'DE'
GROUP BY s.store_type, s.country_code
ORDER BY sum({_REV}) ASC NULLS LAST, s.store_type ASC NULLS LAST
"""

SALE_INSTANTS_SQL = """
SELECT date_uuid, CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+')
  AND regexp_full_match(day, '[0-9]+')
  AND regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  THEN try_strptime(year || '-' || month || '-' || day || ' ' || timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
FROM dim_date_times
"""

SALE_GAPS_PER_SALE_SQL = f"""
WITH i AS ({SALE_INSTANTS_SQL})
SELECT date_uuid, ts::TIMESTAMP AS sale_ts,
       lag(ts) OVER (ORDER BY ts, date_uuid NULLS LAST)::TIMESTAMP AS previous_sale_ts,
       (epoch_ms(ts) - epoch_ms(lag(ts) OVER (ORDER BY ts, date_uuid NULLS LAST)))::BIGINT AS gap_ms
FROM i WHERE ts IS NOT NULL
"""

_LABEL = ("printf('\"hours:\" %d,' || chr(9) || '\"minutes:\" %d,' || chr(9) || "
          "'\"seconds:\" %d ,' || chr(9) || '\"milliseconds:\" %d', "
          "m // 3600000, (m % 3600000) // 60000, (m % 60000) // 1000, m % 1000)")

SALES_GAP_BY_YEAR_SQL = f"""
WITH i AS ({SALE_INSTANTS_SQL}),
g AS (SELECT year(ts) AS y, epoch_ms(ts) - epoch_ms(lag(ts) OVER (ORDER BY ts)) AS gap
      FROM i WHERE ts IS NOT NULL),
a AS (SELECT y::VARCHAR AS year, (sum(gap) // count(gap))::BIGINT AS m FROM g GROUP BY y)
SELECT year, m AS mean_gap_ms, CASE WHEN m IS NOT NULL THEN {_LABEL} END AS actual_time_taken
FROM a ORDER BY mean_gap_ms DESC NULLS FIRST, year ASC LIMIT 5
"""

SALES_GAP_ALL_YEARS_SQL = SALES_GAP_BY_YEAR_SQL.replace(
    "ORDER BY mean_gap_ms DESC NULLS FIRST, year ASC LIMIT 5", "")

REVENUE_BY_YEAR_MONTH_SQL = f"""
SELECT d.year, d.month, count(*)::BIGINT AS order_rows, sum({_REV})::DECIMAL(38,2) AS revenue
FROM {_DATED} GROUP BY d.year, d.month
"""
