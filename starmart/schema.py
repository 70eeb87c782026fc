"""Declared schemas of the raw sources and of the warehouse tables.

Raw sources are read with these schemas (never inferred).  The warehouse
specification lists each target table's columns in order with their Spark
types and the character limits the load jobs enforce.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "legacy_users": T.StructType(
        [T.StructField("index", T.LongType())]
        + [
            T.StructField(c, T.StringType())
            for c in (
                "first_name", "last_name", "date_of_birth", "company",
                "email_address", "address", "country", "country_code",
                "phone_number", "join_date", "user_uuid",
            )
        ]
    ),
    "card_document_rows": T.StructType(
        [
            T.StructField(c, T.StringType())
            for c in ("card_number", "expiry_date", "card_provider",
                      "date_payment_confirmed", "source_file")
        ]
        + [T.StructField("page_number", T.IntegerType())]
    ),
    "store_responses": T.StructType(
        [
            T.StructField("store_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("status_code", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "product_listing": T.StructType(
        [
            T.StructField(c, T.StringType())
            for c in ("row_no", "product_name", "product_price", "weight",
                      "category", "EAN", "date_added", "uuid", "removed",
                      "product_code")
        ]
    ),
    "legacy_orders": T.StructType(
        [
            T.StructField("level_0", T.LongType()),
            T.StructField("index", T.LongType()),
            T.StructField("date_uuid", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("user_uuid", T.StringType()),
            T.StructField("card_number", T.StringType()),
            T.StructField("store_code", T.StringType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("unnamed_1", T.DoubleType()),
            T.StructField("product_quantity", T.LongType()),
        ]
    ),
    "sale_times": T.StructType(
        [
            T.StructField(c, T.StringType())
            for c in ("timestamp", "month", "year", "day", "time_period",
                      "date_uuid")
        ]
    ),
    "product_price_listings": T.StructType(
        [
            T.StructField("listing_id", T.LongType()),
            T.StructField("loaded_on", T.DateType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("product_price", T.StringType()),
        ]
    ),
    "sale_time_arrivals": T.StructType(
        [
            T.StructField("arrival_no", T.LongType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("batch_no", T.LongType()),
        ]
        + [T.StructField(c, T.StringType()) for c in ("year", "month", "day", "timestamp")]
    ),
}

# The twelve text keys of a store record in the store API's JSON body.
STORE_RECORD_KEYS = (
    "index", "address", "longitude", "lat", "locality", "store_code",
    "staff_numbers", "opening_date", "store_type", "latitude",
    "country_code", "continent",
)
STORE_RECORD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in STORE_RECORD_KEYS]
)

S = T.StringType()
D = T.DateType()


class Column_:
    """One warehouse column: name, Spark type and enforced character limit."""

    __slots__ = ("name", "dtype", "max_chars")

    def __init__(self, name: str, dtype: T.DataType, max_chars: int | None = None):
        self.name = name
        self.dtype = dtype
        self.max_chars = max_chars


# Target tables in column order, with the limits each load job enforces.
WAREHOUSE: dict[str, list[Column_]] = {
    "dim_users": [
        Column_("user_uuid", S), Column_("first_name", S, 255),
        Column_("last_name", S, 255), Column_("date_of_birth", D),
        Column_("company", S), Column_("email_address", S),
        Column_("address", S), Column_("country", S),
        Column_("country_code", S, 2), Column_("phone_number", S),
        Column_("join_date", D),
    ],
    "dim_card_details": [
        Column_("card_number", S, 19), Column_("expiry_date", S, 5),
        Column_("card_provider", S), Column_("date_payment_confirmed", D),
    ],
    "dim_store_details": [
        Column_("store_code", S, 50), Column_("store_type", S, 255),
        Column_("address", S), Column_("locality", S, 255),
        Column_("country_code", S, 2), Column_("continent", S, 255),
        Column_("longitude", T.DoubleType()), Column_("latitude", T.DoubleType()),
        Column_("staff_numbers", T.ShortType()), Column_("opening_date", D),
    ],
    "dim_products": [
        Column_("product_code", S, 50), Column_("product_name", S),
        Column_("price_gbp", T.DecimalType(12, 2)), Column_("weight_kg", T.DoubleType()),
        Column_("weight_class", S), Column_("category", S), Column_("EAN", S),
        Column_("date_added", D), Column_("uuid", S),
        Column_("still_available", T.BooleanType()),
    ],
    "orders_table": [
        Column_("date_uuid", S), Column_("user_uuid", S),
        Column_("card_number", S, 50), Column_("store_code", S, 50),
        Column_("product_code", S, 50), Column_("product_quantity", T.ShortType()),
    ],
    "dim_date_times": [
        Column_("date_uuid", S), Column_("year", S, 4), Column_("month", S, 2),
        Column_("day", S, 2), Column_("timestamp", S), Column_("time_period", S, 11),
    ],
}

# Load order of a full build, and the raw source of each target table.
SOURCE_OF: dict[str, str] = {
    "dim_users": "legacy_users",
    "dim_card_details": "card_document_rows",
    "dim_store_details": "store_responses",
    "dim_products": "product_listing",
    "orders_table": "legacy_orders",
    "dim_date_times": "sale_times",
}
TABLE_ORDER = tuple(SOURCE_OF)

# Primary key of each dimension, and the fact columns that reference them.
PRIMARY_KEYS: dict[str, str] = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}
FOREIGN_KEYS: list[tuple[str, str]] = [
    ("date_uuid", "dim_date_times"),
    ("user_uuid", "dim_users"),
    ("card_number", "dim_card_details"),
    ("store_code", "dim_store_details"),
    ("product_code", "dim_products"),
]

# Default allow-lists used to drop junk rows (exact, case-sensitive).
CARD_PROVIDERS = (
    "American Express", "Diners Club / Carte Blanche", "Discover",
    "JCB 15 digit", "JCB 16 digit", "Maestro", "Mastercard",
    "VISA 13 digit", "VISA 16 digit", "VISA 19 digit",
)
CONTINENTS = ("Europe", "America")
CATEGORIES = (
    "diy", "food-and-drink", "health-and-beauty", "homeware", "pets",
    "sports-and-leisure", "toys-and-games",
)
TIME_PERIODS = ("Morning", "Midday", "Evening", "Late_Hours")

# Substring repairs applied before the continent allow-list.
CONTINENT_TYPOS = {"eeEurope": "Europe", "eeAmerica": "America"}

# The web store: its country code is blanked during cleaning.
WEB_STORE_CODE = "WEB-1388012W"

# Date layouts tried in order for every free-form date column.
DATE_LAYOUTS = (
    "yyyy-M-d", "yyyy/M/d", "yyyy MMMM d", "MMMM yyyy d", "d MMMM yyyy",
    "M/d/yyyy", "d/M/yyyy", "yyyy-M-d HH:mm:ss",
)

# Missing-value tokens of the products CSV (matched exactly).
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def spark_type_name(dtype: T.DataType) -> str:
    """Short SQL type name: string, date, double, smallint, decimal(12,2)..."""
    return dtype.simpleString()
