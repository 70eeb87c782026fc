"""The six load jobs: clean and type each raw source into its star table.

Each job returns a :class:`LoadOutput` whose ``staged`` frame holds every
row that survived the job's filters, with the target columns, a
``_reason`` (the first target column whose value does not fit, NULL for a
good row) and ``_raw_row`` (the raw values as JSON, only for rejects).
Writing ``staged`` once, partitioned by outcome, stores the table and its
quarantine in a single pass; ``table`` and ``rejects`` are views of it.

Rows removed by allow-lists, completeness or duplicate rules are filtered,
not rejected.  A value that does not fit its target type or length is
rejected with its reason instead of failing the whole load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import functions as sf
from starmart.operators.transforms import first_failing, keep_allowed
from starmart.schema import (
    CARD_PROVIDERS, CATEGORIES, CONTINENT_TYPOS, CONTINENTS, SOURCE_OF,
    TIME_PERIODS, WAREHOUSE, WEB_STORE_CODE,
)
from starmart.sources.raw import read_product_listing
from starmart.sources.store_api import parse_store_responses

REASON = "_reason"
RAW_ROW = "_raw_row"
#: Raw user id beside the canonical one: with the other columns it tells
#: whether a later delivery repeats a user row.
RAW_USER = "_raw_user_uuid"
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def target_columns(table: str) -> list[str]:
    return [c.name for c in WAREHOUSE[table]]


@dataclass(frozen=True)
class LoadOutput:
    """Result of one load job (see module docstring)."""

    table_name: str
    source_table: str
    staged: DataFrame

    @property
    def columns(self) -> list[str]:
        return target_columns(self.table_name)

    @property
    def table(self) -> DataFrame:
        """The conformed rows, in target column order."""
        return self.staged.where(F.col(REASON).isNull()).select(*self.columns)

    @property
    def rejects(self) -> DataFrame:
        """Rejected rows: table_name, source_table, reason, raw_row."""
        return self.staged.where(F.col(REASON).isNotNull()).select(
            F.lit(self.table_name).alias("table_name"),
            F.lit(self.source_table).alias("source_table"),
            F.col(REASON).alias("reason"),
            F.col(RAW_ROW).alias("raw_row"),
        )


def _too_long(c: str | Column, limit: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(c) > limit


def _bad_uuid(raw: Column) -> Column:
    """A non-NULL value that is not a UUID (checked on the raw text, so the
    reject filter never recomputes the canonical form)."""
    return raw.isNotNull() & ~sf.is_uuid(raw)


def _normalized_too_long(raw: str, normalized: str, limit: int) -> Column:
    """Normalising never lengthens a value, so only long raw values need
    their normalised length checked."""
    return (F.char_length(raw) > limit) & _too_long(normalized, limit)


def _stage(table: str, df: DataFrame, checks: list[tuple[str, Column]],
           raw: Column, extra: tuple[str, ...] = ()) -> LoadOutput:
    """Typed columns in target order plus the reject reason, raw JSON and
    ``extra`` columns that are stored but aren't part of the table."""
    specs = WAREHOUSE[table]
    reason = first_failing(checks)
    staged = df.select(
        *[F.col(c.name).cast(c.dtype).alias(c.name) for c in specs],
        reason.alias(REASON),
        F.when(reason.isNotNull(), F.to_json(raw, {"ignoreNullFields": "false"})).alias(RAW_ROW),
        *extra,
    )
    return LoadOutput(table, SOURCE_OF[table], staged)


def _in_smallint(c: Column) -> Column:
    return c.between(SMALLINT_MIN, SMALLINT_MAX)


def load_dim_users(raw: DataFrame) -> LoadOutput:
    """Legacy users -> ``dim_users``.

    Dates are parsed with the configured layouts (a bad date becomes NULL),
    phones keep only digits after deleting ``(0)``, ``GGB`` becomes ``GB``.
    Rows with any NULL are dropped and rows equal in every column are kept
    once.  The UUID is written in canonical form; a row with a malformed
    UUID, a country code over 2 or a name over 255 characters is rejected.
    """
    cols = [c for c in raw.columns if c != "index"]
    fixed = raw.select(
        *[F.col(c) for c in ("user_uuid", "first_name", "last_name")],
        sf.parse_mixed_dates("date_of_birth").alias("date_of_birth"),
        *[F.col(c) for c in ("company", "email_address", "address", "country")],
        sf.fix_typos("country_code", {"GGB": "GB"}).alias("country_code"),
        sf.normalize_phone("phone_number").alias("phone_number"),
        sf.parse_mixed_dates("join_date").alias("join_date"),
        F.struct(*cols).alias("_raw"),
    )
    values = [c for c in fixed.columns if c != "_raw"]
    # One copy per distinct cleaned row; the smallest raw form is kept so
    # a rerun quarantines identical raw text.
    distinct = (fixed.na.drop(how="any", subset=values)
                .groupBy(*values).agg(F.min("_raw").alias("_raw")))
    uuid = sf.canonical_uuid("user_uuid")
    typed = distinct.withColumn(RAW_USER, F.col("user_uuid")).withColumn("user_uuid", uuid)
    checks = [
        ("user_uuid", _bad_uuid(F.col(RAW_USER))),
        ("first_name", _too_long("first_name", 255)),
        ("last_name", _too_long("last_name", 255)),
        ("country_code", _too_long("country_code", 2)),
    ]
    return _stage("dim_users", typed, checks, F.col("_raw"), (RAW_USER,))


def load_dim_card_details(raw: DataFrame) -> LoadOutput:
    """Card rows from the PDF pages -> ``dim_card_details``.

    Only known providers are kept (this also drops the repeated page
    headers).  Card numbers are normalised to digits without leading
    zeros; a bad confirmation date becomes NULL but keeps the row;
    repeated rows stay.  Numbers over 19 or expiry dates over 5
    characters are rejected.
    """
    cols = raw.columns
    kept = keep_allowed(raw, "card_provider", CARD_PROVIDERS)
    typed = kept.select(
        sf.normalize_identifier("card_number").alias("card_number"),
        "expiry_date", "card_provider",
        sf.parse_mixed_dates("date_payment_confirmed").alias("date_payment_confirmed"),
        F.struct(*cols).alias("_raw"),
    )
    checks = [
        ("card_number", _too_long("card_number", 19)),
        ("expiry_date", _too_long("expiry_date", 5)),
    ]
    return _stage("dim_card_details", typed, checks, F.col("_raw"))


def load_dim_store_details(raw: DataFrame) -> LoadOutput:
    """Store API call log -> ``dim_store_details``.

    The log is first reduced to one record per store id.  Continent typos
    are fixed before the continent allow-list; coordinates become doubles
    (``N/A`` is NULL); letters are removed from staff counts; the web
    store's country is blanked.  A missing or unparseable opening date or
    staff count, a staff count outside smallint, or an over-long code,
    country, locality, type or continent is rejected.
    """
    records = parse_store_responses(raw)
    cols = records.columns
    fixed = records.withColumn("continent", sf.fix_typos("continent", CONTINENT_TYPOS))
    kept = keep_allowed(fixed, "continent", CONTINENTS)
    staff = sf.repair_integer("staff_numbers")
    typed = kept.select(
        "store_code", "store_type", "address", "locality",
        F.when(F.coalesce(F.col("store_code") != WEB_STORE_CODE, F.lit(True)),
               F.col("country_code")).alias("country_code"),
        "continent",
        sf.parse_decimal_double("longitude").alias("longitude"),
        sf.parse_decimal_double("latitude").alias("latitude"),
        staff.alias("_staff"),
        sf.parse_mixed_dates("opening_date").alias("opening_date"),
        F.struct(*cols).alias("_raw"),
    )
    ok_staff = F.col("_staff").isNotNull() & _in_smallint(F.col("_staff"))
    typed = typed.withColumn(
        "staff_numbers", F.when(ok_staff, F.col("_staff").try_cast("smallint")))
    checks = [
        ("store_code", _too_long("store_code", 50)),
        ("store_type", _too_long("store_type", 255)),
        ("locality", _too_long("locality", 255)),
        ("country_code", _too_long("country_code", 2)),
        ("continent", _too_long("continent", 255)),
        ("staff_numbers", ~ok_staff),
        ("opening_date", F.col("opening_date").isNull()),
    ]
    return _stage("dim_store_details", typed, checks, F.col("_raw"))


def load_dim_products(raw: DataFrame) -> LoadOutput:
    """Products CSV rows -> ``dim_products``.

    Missing-value tokens become NULL, only known categories are kept,
    weights are converted to kilograms and classed for shipping, prices
    become exact pence, EANs lose leading zeros, ``removed`` becomes the
    ``still_available`` flag.  A malformed UUID or a product code over 50
    characters is rejected.
    """
    listing = read_product_listing(raw)
    cols = listing.columns
    kept = keep_allowed(listing, "category", CATEGORIES)
    weight = sf.weight_to_kg("weight")
    typed = kept.select(
        "product_code", "product_name",
        sf.parse_price("product_price").alias("price_gbp"),
        weight.alias("weight_kg"),
        sf.weight_class(weight).alias("weight_class"),
        "category",
        sf.digits_without_leading_zeros("EAN").alias("EAN"),
        sf.parse_mixed_dates("date_added").alias("date_added"),
        sf.canonical_uuid("uuid").alias("uuid"),
        sf.availability_flag("removed").alias("still_available"),
        F.col("uuid").alias("_uuid_raw"),
        F.struct(*cols).alias("_raw"),
    )
    checks = [
        ("product_code", _too_long("product_code", 50)),
        ("uuid", _bad_uuid(F.col("_uuid_raw"))),
    ]
    return _stage("dim_products", typed, checks, F.col("_raw"))


def load_orders_table(raw: DataFrame) -> LoadOutput:
    """Legacy orders -> the ``orders_table`` fact, keeping every row.

    Row numbers and the unused name columns are dropped, UUIDs written in
    canonical form, card numbers normalised like the card dimension's,
    quantities typed as smallint.  Repeated rows and unknown keys stay; a
    malformed UUID, a code over 50 characters or a quantity outside
    smallint is rejected.
    """
    cols = raw.columns
    q = F.col("product_quantity")
    typed = raw.select(
        sf.canonical_uuid("date_uuid").alias("date_uuid"),
        sf.canonical_uuid("user_uuid").alias("user_uuid"),
        sf.normalize_identifier("card_number").alias("card_number"),
        "store_code", "product_code",
        F.when(_in_smallint(q), q.try_cast("smallint")).alias("product_quantity"),
        F.col("date_uuid").alias("_d_raw"), F.col("user_uuid").alias("_u_raw"),
        F.col("card_number").alias("_c_raw"), q.alias("_q_raw"),
        F.struct(*cols).alias("_raw"),
    )
    checks = [
        ("date_uuid", _bad_uuid(F.col("_d_raw"))),
        ("user_uuid", _bad_uuid(F.col("_u_raw"))),
        ("card_number", _normalized_too_long("_c_raw", "card_number", 50)),
        ("store_code", _too_long("store_code", 50)),
        ("product_code", _too_long("product_code", 50)),
        ("product_quantity", F.col("_q_raw").isNotNull() & ~_in_smallint(F.col("_q_raw"))),
    ]
    return _stage("orders_table", typed, checks, F.col("_raw"))


def _date_part(c: str) -> Column:
    """Blank-trimmed; digits lose leading zeros; other text unchanged."""
    raw = F.col(c)
    t = sf.trim_blanks(raw)
    slow = F.when(t.rlike(r"\A[0-9]+\z"), sf.strip_leading_zeros(t)).otherwise(t)
    return F.when(raw.rlike(r"\A[1-9][0-9]*\z"), raw).otherwise(slow)


def load_dim_date_times(raw: DataFrame) -> LoadOutput:
    """Sale-time document rows -> ``dim_date_times``, one row per sale.

    Only known time periods are kept.  Year, month and day lose
    surrounding blanks and leading zeros; the UUID is written in canonical
    form; repeated rows stay.  A malformed UUID or an over-long date part
    is rejected.
    """
    cols = raw.columns
    kept = keep_allowed(raw, "time_period", TIME_PERIODS)
    typed = kept.select(
        sf.canonical_uuid("date_uuid").alias("date_uuid"),
        _date_part("year").alias("year"),
        _date_part("month").alias("month"),
        _date_part("day").alias("day"),
        "timestamp", "time_period",
        F.col("date_uuid").alias("_d_raw"),
        F.struct(*cols).alias("_raw"),
    )
    checks = [
        ("date_uuid", _bad_uuid(F.col("_d_raw"))),
        ("year", _too_long("year", 4)),
        ("month", _too_long("month", 2)),
        ("day", _too_long("day", 2)),
        ("time_period", _too_long("time_period", 11)),
    ]
    return _stage("dim_date_times", typed, checks, F.col("_raw"))


LOADERS = {
    "dim_users": load_dim_users,
    "dim_card_details": load_dim_card_details,
    "dim_store_details": load_dim_store_details,
    "dim_products": load_dim_products,
    "orders_table": load_orders_table,
    "dim_date_times": load_dim_date_times,
}


# -- reference SQL (DuckDB) for the conformed rows of each load job -----------
# Plain SQL over the raw tables, used by the tests as an independent
# statement of what each load job keeps.

_UUID_RE = ("[0-9A-Fa-f]{4}(-?[0-9A-Fa-f]{4}){7}|"
            "\\{[0-9A-Fa-f]{4}(-?[0-9A-Fa-f]{4}){7}\\}")
_DATE_SHAPES = ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}|"
                "[0-9]{4} [A-Za-z]+ [0-9]{1,2}|[A-Za-z]+ [0-9]{4} [0-9]{1,2}|"
                "[0-9]{1,2} [A-Za-z]+ [0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|"
                "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}")


def _sql_date(c: str) -> str:
    fmts = ["%Y-%m-%d", "%Y/%m/%d", "%Y %B %d", "%B %Y %d", "%d %B %Y", "%m/%d/%Y",
            "%d/%m/%Y", "%Y-%m-%d %H:%M:%S"]
    tries = ", ".join(f"try_strptime({c}, '{f}')" for f in fmts)
    return f"CASE WHEN regexp_full_match({c}, '{_DATE_SHAPES}') THEN coalesce({tries})::DATE END"


def _sql_uuid(c: str) -> str:
    h = f"lower(translate({c}, '{{}}-', ''))"
    return (f"CASE WHEN regexp_full_match({c}, '{_UUID_RE}') THEN "
            f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) "
            f"|| '-' || substr({h}, 17, 4) || '-' || substr({h}, 21, 12) END")


def _sql_bad_uuid(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{_UUID_RE}'))"


def _sql_no_zeros(c: str) -> str:
    return f"CASE WHEN ltrim({c}, '0') = '' THEN '0' ELSE ltrim({c}, '0') END"


_SQL_BLANKS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _sql_card(c: str) -> str:
    t = f"trim(regexp_replace({c}, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g'), {_SQL_BLANKS})"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN {_sql_no_zeros(t)} END"


DIM_USERS_SQL = f"""
WITH fixed AS (
  SELECT user_uuid, first_name, last_name, {_sql_date('date_of_birth')} AS date_of_birth,
         company, email_address, address, country, replace(country_code, 'GGB', 'GB') AS country_code,
         regexp_replace(replace(phone_number, '(0)', ''), '[^0-9]', '', 'g') AS phone_number,
         {_sql_date('join_date')} AS join_date
  FROM legacy_users),
kept AS (
  SELECT DISTINCT * FROM fixed
  WHERE user_uuid IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND date_of_birth IS NOT NULL AND company IS NOT NULL AND email_address IS NOT NULL
    AND address IS NOT NULL AND country IS NOT NULL AND country_code IS NOT NULL
    AND phone_number IS NOT NULL AND join_date IS NOT NULL)
SELECT {_sql_uuid('user_uuid')} AS user_uuid, first_name, last_name, date_of_birth, company,
       email_address, address, country, country_code, phone_number, join_date
FROM kept
WHERE NOT {_sql_bad_uuid('user_uuid')} AND length(first_name) <= 255
  AND length(last_name) <= 255 AND length(country_code) <= 2
"""

DIM_CARD_DETAILS_SQL = f"""
SELECT * FROM (
  SELECT {_sql_card('card_number')} AS card_number, expiry_date, card_provider,
         {_sql_date('date_payment_confirmed')} AS date_payment_confirmed
  FROM card_document_rows
  WHERE card_provider IN ('American Express', 'Diners Club / Carte Blanche', 'Discover',
        'JCB 15 digit', 'JCB 16 digit', 'Maestro', 'Mastercard', 'VISA 13 digit',
        'VISA 16 digit', 'VISA 19 digit'))
WHERE coalesce(length(card_number) <= 19, true) AND coalesce(length(expiry_date) <= 5, true)
"""

STORE_RECORDS_SQL = """
WITH cand AS (
  SELECT store_id, fetched_at, body FROM store_responses
  WHERE status_code = 200 AND coalesce(list_contains(json_keys(body), 'store_code'), false)),
latest AS (SELECT store_id, arg_max(body, (fetched_at, body)) AS body FROM cand GROUP BY store_id)
SELECT store_id,
  json_extract_string(body, '$.index') AS "index", json_extract_string(body, '$.address') AS address,
  json_extract_string(body, '$.longitude') AS longitude, json_extract_string(body, '$.lat') AS lat,
  json_extract_string(body, '$.locality') AS locality,
  json_extract_string(body, '$.store_code') AS store_code,
  json_extract_string(body, '$.staff_numbers') AS staff_numbers,
  json_extract_string(body, '$.opening_date') AS opening_date,
  json_extract_string(body, '$.store_type') AS store_type,
  json_extract_string(body, '$.latitude') AS latitude,
  json_extract_string(body, '$.country_code') AS country_code,
  json_extract_string(body, '$.continent') AS continent
FROM latest
"""

_SQL_DECIMAL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"

DIM_STORE_DETAILS_SQL = f"""
WITH rec AS ({STORE_RECORDS_SQL}),
fixed AS (
  SELECT *, replace(replace(continent, 'eeEurope', 'Europe'), 'eeAmerica', 'America') AS cont,
         regexp_replace(staff_numbers, '[A-Za-z]', '', 'g') AS staff_digits
  FROM rec),
typed AS (
  SELECT store_code, store_type, address, locality,
         CASE WHEN store_code = 'WEB-1388012W' THEN NULL ELSE country_code END AS country_code,
         cont AS continent,
         CASE WHEN regexp_full_match(longitude, '{_SQL_DECIMAL}') THEN longitude::DOUBLE END AS longitude,
         CASE WHEN regexp_full_match(latitude, '{_SQL_DECIMAL}') THEN latitude::DOUBLE END AS latitude,
         CASE WHEN regexp_full_match(staff_digits, '\\s*[+-]?[0-9]+\\s*')
              THEN try_cast(trim(staff_digits) AS HUGEINT) END AS staff,
         {_sql_date('opening_date')} AS opening_date
  FROM fixed WHERE cont IN ('Europe', 'America'))
SELECT store_code, store_type, address, locality, country_code, continent, longitude, latitude,
       staff::SMALLINT AS staff_numbers, opening_date
FROM typed
WHERE coalesce(length(store_code) <= 50, true) AND coalesce(length(store_type) <= 255, true)
  AND coalesce(length(locality) <= 255, true) AND coalesce(length(country_code) <= 2, true)
  AND coalesce(length(continent) <= 255, true) AND staff BETWEEN -32768 AND 32767
  AND opening_date IS NOT NULL
"""

_NULL_TOKENS_SQL = ("('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
                    "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
                    "'nan', 'null')")


def _sql_token(c: str) -> str:
    return f"CASE WHEN {c} IN {_NULL_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}"


PRODUCT_LISTING_SQL = "SELECT row_no, " + ", ".join(_sql_token(c) for c in (
    "product_name", "product_price", "weight", "category", "\"EAN\"", "date_added", "uuid",
    "removed", "product_code")) + " FROM product_listing"

_N = "([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
WEIGHT_KG_SQL = (
    "(CASE WHEN regexp_full_match(w, '{n}(kg)?') THEN regexp_extract(w, '^{n}', 1)::DECIMAL(20,6)::DOUBLE "
    "WHEN regexp_full_match(w, '{n}(g|ml)') THEN (regexp_extract(w, '^{n}', 1)::DECIMAL(20,6) / 1000)::DOUBLE "
    "WHEN regexp_full_match(w, '{n} x {n}(g|ml)') THEN (regexp_extract(w, '^{n} x {n}', 1)::DECIMAL(18,9) "
    "* regexp_extract(w, '^{n} x {n}', 3)::DECIMAL(18,9) / 1000)::DOUBLE "
    "WHEN regexp_full_match(w, '{n}oz') THEN round(regexp_extract(w, '^{n}', 1)::DECIMAL(20,6) "
    "* 0.028349523125, 3)::DOUBLE END)").format(n=_N)

DIM_PRODUCTS_SQL = f"""
WITH p AS ({PRODUCT_LISTING_SQL}),
k AS (
  SELECT *, regexp_replace(weight, ' \\.$', '') AS w, replace(product_price, '£', '') AS price_text
  FROM p WHERE category IN ('diy', 'food-and-drink', 'health-and-beauty', 'homeware', 'pets',
                            'sports-and-leisure', 'toys-and-games')),
t AS (
  SELECT product_code, product_name,
         CASE WHEN regexp_full_match(price_text, '{_SQL_DECIMAL}')
              THEN round(price_text::DECIMAL(38,18), 2)::DECIMAL(12,2) END AS price_gbp,
         {WEIGHT_KG_SQL} AS weight_kg, category,
         CASE WHEN regexp_full_match("EAN", '[0-9]+') THEN {_sql_no_zeros('"EAN"')} END AS "EAN",
         {_sql_date('date_added')} AS date_added, {_sql_uuid('uuid')} AS uuid_c, uuid AS uuid_raw,
         coalesce(removed LIKE 'Still_%', false) AS still_available
  FROM k)
SELECT product_code, product_name, price_gbp, weight_kg,
       CASE WHEN weight_kg < 2 THEN 'Light' WHEN weight_kg BETWEEN 3 AND 40 THEN 'Mid_Sized'
            WHEN weight_kg BETWEEN 41 AND 140 THEN 'Heavy' ELSE 'Truck_required' END AS weight_class,
       category, "EAN", date_added, uuid_c AS uuid, still_available
FROM t WHERE coalesce(length(product_code) <= 50, true) AND NOT {_sql_bad_uuid('uuid_raw')}
"""

ORDERS_TABLE_SQL = f"""
SELECT {_sql_uuid('date_uuid')} AS date_uuid, {_sql_uuid('user_uuid')} AS user_uuid,
       {_sql_card('card_number')} AS card_number, store_code, product_code,
       product_quantity::SMALLINT AS product_quantity
FROM legacy_orders
WHERE NOT {_sql_bad_uuid('date_uuid')} AND NOT {_sql_bad_uuid('user_uuid')}
  AND coalesce(length({_sql_card('card_number')}) <= 50, true)
  AND coalesce(length(store_code) <= 50, true) AND coalesce(length(product_code) <= 50, true)
  AND coalesce(product_quantity BETWEEN -32768 AND 32767, true)
"""


def _sql_part(c: str) -> str:
    t = f"trim({c}, {_SQL_BLANKS})"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN {_sql_no_zeros(t)} ELSE {t} END"


DIM_DATE_TIMES_SQL = f"""
SELECT * FROM (
  SELECT {_sql_uuid('date_uuid')} AS date_uuid, {_sql_part('year')} AS year,
         {_sql_part('month')} AS month, {_sql_part('day')} AS day, timestamp, time_period,
         date_uuid AS d_raw
  FROM sale_times WHERE time_period IN ('Morning', 'Midday', 'Evening', 'Late_Hours'))
WHERE NOT {_sql_bad_uuid('d_raw')} AND coalesce(length(year) <= 4, true)
  AND coalesce(length(month) <= 2, true) AND coalesce(length(day) <= 2, true)
"""

STAR_SQL = {
    "dim_users": DIM_USERS_SQL,
    "dim_card_details": DIM_CARD_DETAILS_SQL,
    "dim_store_details": DIM_STORE_DETAILS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "orders_table": ORDERS_TABLE_SQL,
    "dim_date_times": "SELECT date_uuid, year, month, day, timestamp, time_period FROM ("
                      + DIM_DATE_TIMES_SQL + ")",
}


def with_star(sql: str) -> str:
    """Prefix a query over the star tables with the star's definitions."""
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in STAR_SQL.items())
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:]}"
    return f"WITH {ctes}\n{body}"



# Rows each load job keeps through its filters, before the type and length
# checks: what cleaning_yield splits into written and rejected rows.
_USERS_FIXED = (f"SELECT user_uuid, first_name, last_name, {_sql_date('date_of_birth')} AS dob, company, "
                f"email_address, address, country, replace(country_code, 'GGB', 'GB') AS cc, "
                f"regexp_replace(replace(phone_number, '(0)', ''), '[^0-9]', '', 'g') AS phone, "
                f"{_sql_date('join_date')} AS jd FROM legacy_users")
SURVIVOR_COUNT_SQL = {
    "dim_users": f"SELECT count(*) FROM (SELECT DISTINCT * FROM ({_USERS_FIXED}) f "
                 "WHERE user_uuid IS NOT NULL AND first_name IS NOT NULL "
                 "AND last_name IS NOT NULL AND dob IS NOT NULL AND company IS NOT NULL "
                 "AND email_address IS NOT NULL AND address IS NOT NULL AND country IS NOT NULL "
                 "AND cc IS NOT NULL AND phone IS NOT NULL AND jd IS NOT NULL)",
    "dim_card_details": "SELECT count(*) FROM card_document_rows WHERE card_provider IN "
                        "('American Express', 'Diners Club / Carte Blanche', 'Discover', "
                        "'JCB 15 digit', 'JCB 16 digit', 'Maestro', 'Mastercard', 'VISA 13 digit', "
                        "'VISA 16 digit', 'VISA 19 digit')",
    "dim_store_details": f"SELECT count(*) FROM ({STORE_RECORDS_SQL}) r WHERE replace(replace("
                         "continent, 'eeEurope', 'Europe'), 'eeAmerica', 'America') IN ('Europe', 'America')",
    "dim_products": f"SELECT count(*) FROM ({PRODUCT_LISTING_SQL}) p WHERE category IN ('diy', "
                    "'food-and-drink', 'health-and-beauty', 'homeware', 'pets', "
                    "'sports-and-leisure', 'toys-and-games')",
    "orders_table": "SELECT count(*) FROM legacy_orders",
    "dim_date_times": "SELECT count(*) FROM sale_times WHERE time_period IN "
                      "('Morning', 'Midday', 'Evening', 'Late_Hours')",
}

CLEANING_YIELD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{SOURCE_OF[t]}' AS source_table, "
    f"(SELECT count(*) FROM {SOURCE_OF[t]})::BIGINT AS rows_in, "
    f"(({SURVIVOR_COUNT_SQL[t]}) - (SELECT count(*) FROM {t}))::BIGINT AS rows_rejected, "
    f"(SELECT count(*) FROM {t})::BIGINT AS rows_written"
    for t in SURVIVOR_COUNT_SQL)
