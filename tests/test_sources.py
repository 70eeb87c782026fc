"""Round trips through every connector, offline.

Documents, API answers and CSV rows below are made up for the tests.
"""

import json
from collections import Counter

from pyspark.sql import functions as F

from starmart.sources import connectors as cx
from starmart.sources.raw import extract_card_rows, read_raw
from starmart.sources.store_api import parse_store_responses


def ms(df):
    return Counter(tuple(r) for r in df.collect())


def test_jdbc_round_trip_in_parallel_ranges(spark, data_dir):
    orders = read_raw(spark, f"{data_dir}/sf0.001", "legacy_orders")
    url = "jdbc:derby:memory:starmart_orders;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    cx.write_replace(orders, "legacy_orders", fmt="jdbc", jdbc_url=url, properties=props)
    back = cx.scan_jdbc(spark, url, "legacy_orders", partition_column="level_0",
                        num_partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4
    assert ms(back.select(*orders.columns)) == ms(orders)


def test_document_pages_are_stacked_without_headers(spark, scratch):
    head = "card_number,expiry_date,card_provider,date_payment_confirmed\n"
    doc1 = head + "4000000000000002,01/30,VISA 16 digit,2020-01-02\n\f" + head + \
        "??42,02/31,Maestro,2021-05-06\n4000000000000002,01/30,VISA 16 digit,2020-01-02\n"
    doc2 = head + '"36000000000000",03/29,"Diners Club / Carte Blanche",2019-07-08\n'
    folder = f"{scratch}/docs"
    import os
    os.makedirs(folder)
    for name, text in (("a.txt", doc1), ("b.txt", doc2)):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    rows = cx.scan_document_tables(spark, folder)
    assert rows.count() == 7
    cards = ms(extract_card_rows(rows))
    assert cards == Counter({
        ("4000000000000002", "01/30", "VISA 16 digit", "2020-01-02", "a.txt", 1): 1,
        ("??42", "02/31", "Maestro", "2021-05-06", "a.txt", 2): 1,
        ("4000000000000002", "01/30", "VISA 16 digit", "2020-01-02", "a.txt", 2): 1,
        ("36000000000000", "03/29", "Diners Club / Carte Blanche", "2019-07-08", "b.txt", 1): 1,
    })


def test_rest_fetch_retries_and_logs_every_call(spark, scratch):
    seen = {}

    def fake_api(store_id):
        seen[store_id] = seen.get(store_id, 0) + 1
        if store_id == 2 and seen[store_id] == 1:
            return 503, '{"message": "Service Unavailable"}'
        if store_id >= 4:
            return 404, '{"message": "Store not found"}'
        return 200, json.dumps({"index": store_id, "store_code": f"ST-{store_id}"})

    log = cx.fetch_store_details(spark, lambda: 5, fake_api, f"{scratch}/calls",
                                 num_partitions=2, retries=2)
    calls = Counter((r.store_id, r.status_code) for r in log.collect())
    assert calls == Counter({(0, 200): 1, (1, 200): 1, (2, 503): 1, (2, 200): 1, (3, 200): 1,
                             (4, 404): 1})
    recs = {r.store_id: r.store_code for r in parse_store_responses(log).collect()}
    assert recs == {0: "ST-0", 1: "ST-1", 2: "ST-2", 3: "ST-3"}


def test_products_csv(spark, scratch):
    text = (',product_name,product_price,weight,category,EAN,date_added,uuid,removed,product_code\n'
            '0,"Lamp, big ""XL""",£12.50,500g,diy,0012,2020-01-02,u,Still_available,P-1\n'
            '1,NULL,N/A,,diy,nan,2020-01-02,u,Removed,P-2\n')
    path = f"{scratch}/products.csv"
    with open(path, "w") as fh:
        fh.write(text)
    rows = [tuple(r) for r in cx.scan_products_csv(spark, path).orderBy("row_no").collect()]
    assert rows == [
        ("0", 'Lamp, big "XL"', "£12.50", "500g", "diy", "0012", "2020-01-02", "u",
         "Still_available", "P-1"),
        ("1", None, None, None, "diy", None, "2020-01-02", "u", "Removed", "P-2")]


def test_sale_times_json_layouts(spark, scratch):
    recs = [{"timestamp": "10:00:00", "month": "3", "year": "2020", "day": "4",
             "time_period": "Morning", "date_uuid": "a"},
            {"timestamp": "11:00:00", "month": "03", "year": "2021", "day": "5",
             "time_period": "Midday", "date_uuid": None}]
    names = list(recs[0])
    with open(f"{scratch}/records.json", "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in recs))
    with open(f"{scratch}/list.json", "w") as fh:
        json.dump(recs, fh)
    with open(f"{scratch}/columns.json", "w") as fh:
        json.dump({c: {str(i): r[c] for i, r in enumerate(recs)} for c in names}, fh)
    want = Counter(tuple(r[c] for c in ["timestamp", "month", "year", "day", "time_period",
                                        "date_uuid"]) for r in recs)
    assert ms(cx.scan_columnar_json(spark, f"{scratch}/records.json", "records")) == want
    assert ms(cx.scan_columnar_json(spark, f"{scratch}/list.json", "list")) == want
    assert ms(cx.scan_columnar_json(spark, f"{scratch}/columns.json", "columns")) == want
