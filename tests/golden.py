"""A four-order star small enough to check every report by hand.

Every store, product, user and card below is made up for the tests.
"""

from decimal import Decimal

from starmart.plans.star import Star
from starmart.schema import WAREHOUSE
from pyspark.sql import types as T


def schema(table):
    return T.StructType([T.StructField(c.name, c.dtype) for c in WAREHOUSE[table]])


def golden_star(spark):
    stores = [
        ("WEB-1388012W", "Web", None, None, None, "Europe", None, None, 300, None),
        ("ST-1", "Local", None, "Bonn", "DE", "Europe", 7.1, 50.7, 10, None),
        ("ST-2", "Outlet", None, "Bonn", "DE", "Europe", 7.1, 50.7, 20, None),
        ("ST-3", "Local", None, "Leeds", "GB", "Europe", -1.5, 53.8, 40, None),
    ]
    products = [
        ("P-1", "Lamp", Decimal("10.00"), 1.0, "Light", "homeware", None, None, None, True),
        ("P-2", "Rope", Decimal("2.50"), 0.5, "Light", "diy", None, None, None, False),
    ]
    dates = [
        ("d1", "2020", "12", "31", "23:00:00", "Late_Hours"),
        ("d2", "2021", "1", "1", "01:00:00", "Late_Hours"),
        ("d3", "2021", "1", "1", "01:00:03", "Late_Hours"),
        ("d4", "2022", "1", "1", "01:00:03", "Late_Hours"),
    ]
    orders = [
        ("d1", "u1", "1", "ST-1", "P-1", 1),
        ("d2", "u1", "1", "ST-2", "P-2", 2),
        ("d3", "u2", "2", "WEB-1388012W", "P-1", 3),
        ("d4", "u3", "3", "ST-3", "P-2", 6),
    ]
    users = [
        ("u1", "A", "B", None, "c", "a@b.co", "x", "Germany", "DE", "1", None),
        ("u2", "A", "B", None, "c", "a@b.co", "x", "UK", "GB", "1", None),
    ]
    cards = [("1", "01/30", "VISA 16 digit", None), ("2", "01/30", "Maestro", None)]
    return Star.from_tables({
        "dim_users": spark.createDataFrame(users, schema("dim_users")),
        "dim_card_details": spark.createDataFrame(cards, schema("dim_card_details")),
        "dim_store_details": spark.createDataFrame(stores, schema("dim_store_details")),
        "dim_products": spark.createDataFrame(products, schema("dim_products")),
        "orders_table": spark.createDataFrame(orders, schema("orders_table")),
        "dim_date_times": spark.createDataFrame(dates, schema("dim_date_times")),
    })
