"""Key checks and profiling on planted duplicates, NULL keys and orphans.

The keys below are made up for the tests.
"""

from starmart.plans import quality
from starmart.plans.star import Star
from golden import golden_star, schema


def star_with(spark, **tables):
    base = golden_star(spark).tables()
    for name, rows in tables.items():
        base[name] = spark.createDataFrame(rows, schema(name))
    return Star.from_tables(base)


def test_primary_key_violations(spark):
    cards = [("a", "01/30", "Maestro", None), ("a", "01/30", "Maestro", None),
             ("b", "01/30", "Maestro", None), (None, "01/30", "Maestro", None)]
    star = star_with(spark, dim_card_details=cards)
    got = sorted((tuple(r) for r in quality.primary_key_violations(star).collect()),
                 key=lambda r: (r[0], r[2] or ""))
    assert got == [("dim_card_details", "card_number", None, 1),
                   ("dim_card_details", "card_number", "a", 2)]


def test_foreign_keys_and_orphans(spark):
    orders = [("d1", "u1", "a", "ST-1", "P-1", 1), ("d1", "u1", "z", "ST-1", "P-1", 1),
              ("d1", "u1", None, "ST-9", "P-1", 1), ("dX", "u1", "z", "ST-1", "P-1", 2)]
    cards = [("a", "01/30", "Maestro", None)]
    star = star_with(spark, orders_table=orders, dim_card_details=cards)
    fk = sorted(tuple(r) for r in quality.foreign_key_violations(star).collect())
    assert fk == [("card_number", "z", 2), ("date_uuid", "dX", 1), ("store_code", "ST-9", 1)]
    orphans = sorted((r.card_number or "", r.missing_keys)
                     for r in quality.orphan_order_rows(star).collect())
    assert orphans == [("", "store_code"), ("z", "card_number"), ("z", "date_uuid,card_number")]
    audit = {r.constraint_name: (r.kind, r.violation_count)
             for r in quality.constraint_audit(star).collect()}
    assert len(audit) == 10
    assert audit["fk_orders_table_card_number"] == ("f", 2)
    assert audit["pk_user_uuid"] == ("p", 0)


def test_repeated_rows_and_widths(spark):
    orders = [("d1", None, "a", "ST-1", "P-1", 1), ("d1", None, "a", "ST-1", "P-1", 1),
              ("d2", "u1", "abc", "ST-10", "P-1", 1)]
    star = star_with(spark, orders_table=orders)
    rep = [tuple(r) for r in quality.repeated_order_rows(star).collect()]
    assert rep == [("d1", None, "a", "ST-1", "P-1", 1, 2)]
    widths = {r.column_name: r.max_length for r in quality.fit_varchar_widths(star).collect()}
    assert widths == {"card_number": 3, "store_code": 5, "product_code": 3}
    empty = star_with(spark, orders_table=[])
    widths = {r.column_name: r.max_length for r in quality.fit_varchar_widths(empty).collect()}
    assert widths == {"card_number": 50, "store_code": 50, "product_code": 50}


def test_row_counts_and_profile(spark):
    star = golden_star(spark)
    counts = {r.table_name: r.row_count for r in quality.table_row_counts(star).collect()}
    assert counts == {"dim_users": 2, "dim_card_details": 2, "dim_store_details": 4,
                      "dim_products": 2, "orders_table": 4, "dim_date_times": 4}
    prof = {(r.table_name, r.column_name): r for r in quality.column_profile(star).collect()}
    assert len(prof) == 11 + 4 + 10 + 10 + 6 + 6
    loc = prof[("dim_store_details", "locality")]
    assert (loc.position, loc.data_type, loc.declared_length, loc.max_length, loc.null_count) == \
        (4, "string", 255, 5, 1)
    store = prof[("orders_table", "store_code")]
    assert store.declared_length == 12
    staff = prof[("dim_store_details", "staff_numbers")]
    assert (staff.data_type, staff.max_length) == ("smallint", None)
