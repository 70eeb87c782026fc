"""Small raw source tables written to a folder, as the load jobs read them.

Every value is made up for the tests.
"""

import datetime as dt
import json

from starmart.schema import RAW_SCHEMAS

D1 = "0123456789abcdef0123456789abcdef"
D2 = "11111111-2222-3333-4444-555555555555"
USER = "22222222-3333-4444-5555-666666666666"


def store_body(code, cc):
    return json.dumps({"index": 1, "address": "1 Road", "longitude": "7.1", "lat": None,
                       "locality": "Bonn", "store_code": code, "staff_numbers": "12",
                       "opening_date": "2010-06-12", "store_type": "Local", "latitude": "50.7",
                       "country_code": cc, "continent": "Europe"})


def clean_rows(dirty=False):
    t = dt.datetime(2026, 3, 2, 6, 0, 0)
    dates = [("10:00:00", "3", "2020", "4", "Morning", D1),
             ("11:00:00", "3", "2021", "4", "Morning", D2)]
    if dirty:
        dates.append(dates[0])
    return {
        "legacy_users": [(0, "Ann", "Lee", "1980-01-02", "Acme", "a@b.co", "1 Road", "UK", "GB",
                          "020 7946", "2019-03-04", USER)],
        "card_document_rows": [("4000000000000002", "01/30", "Maestro", "2020-01-02", "f.pdf", 1)],
        "store_responses": [(1, t, 200, store_body("ST-1", "DE")),
                            (2, t, 200, store_body("ST-2", "GB"))],
        "product_listing": [("0", "Lamp", "£12.50", "500g", "diy", "0012", "2020-01-02",
                             D1, "Still_available", "P-1")],
        "legacy_orders": [(0, 0, D1, None, None, USER, "4000000000000002", "ST-1", "P-1", None, 2),
                          (1, 1, D2, None, None, USER, "4000000000000002", "ST-2", "P-1", None, 1)],
        "sale_times": dates,
    }


def write_sources(spark, folder, dirty=False):
    for name, rows in clean_rows(dirty).items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder
