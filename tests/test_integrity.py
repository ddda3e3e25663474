from decimal import Decimal

from conftest import STAMP, make_tables
from tavola.operators import integrity
from tavola.plans.deletes import delete_rows
from tavola.sources.io import ingest_snapshot


def _faulty(spark):
    # made-up rows, each breaking one declared rule (ids 1 are clean)
    return make_tables(
        spark,
        categories=[(1, "Mains", STAMP), (2, "   ", STAMP), (3, "x" * 51, STAMP),
                    (4, "\tTabbed", STAMP)],
        customers=[(1, "Ana", "555", "a@x.com", STAMP, STAMP),
                   (2, "Bo", "555", None, STAMP, STAMP), (3, None, None, None, STAMP, STAMP)],
        restaurant_tables=[(1, 1, 4, "available", STAMP, STAMP),
                           (2, 2, 0, "Available", STAMP, STAMP),
                           (3, 2, 2, "occupied", STAMP, STAMP)],
        menu_items=[(1, "Tea", Decimal("2.00"), 1, True, STAMP, STAMP),
                    (2, "Tea", Decimal("0.00"), 1, True, STAMP, STAMP),
                    (3, "Cake", Decimal("3.00"), 99, True, STAMP, STAMP)],
        dine_orders=[(1, 1, 1, "paid", None, STAMP, STAMP), (2, 77, 5, "done", None, STAMP, STAMP)],
        order_items=[(1, 1, 1, 1, Decimal("2.00"), STAMP), (2, 1, 1, 0, Decimal("2.00"), STAMP)],
        order_status_history=[(1, 1, None, "pending", STAMP), (1, 1, None, "pending", STAMP),
                              (2, 9, "pending", "Paid", STAMP)],
        payments=[(1, 1, Decimal("2.00"), "cash", "completed", STAMP, STAMP),
                  (2, 1, Decimal("2.00"), "CASH ", "completed", STAMP, STAMP)],
        reservations=[(1, 1, 1, STAMP, 2, "booked", None, STAMP, STAMP),
                      (2, 8, 1, STAMP, 0, "booked", None, STAMP, STAMP)])


def test_each_planted_fault_is_found(spark):
    t = _faulty(spark)
    cons = {(r.table_name, r.id, r.rule) for r in integrity.check_constraints(t).collect()}
    assert cons == {
        ("categories", 2, "blank:name"), ("categories", 3, "too_long:name"),
        ("customers", 3, "not_null:name"),
        ("restaurant_tables", 2, "not_positive:capacity"),
        ("restaurant_tables", 2, "bad_value:status"),
        ("menu_items", 2, "not_positive:price"),
        ("dine_orders", 2, "bad_value:status"),
        ("order_items", 2, "not_positive:quantity"),
        ("order_status_history", 2, "bad_value:new_status"),
        ("payments", 2, "bad_value:payment_method"),
        ("reservations", 2, "not_positive:guest_count")}
    uniq = {(r.table_name, r.key_name, r.key_value, r.copies)
            for r in integrity.check_unique(t).collect()}
    assert uniq == {("customers", "phone", "555", 2),
                    ("restaurant_tables", "table_number", "2", 2),
                    ("menu_items", "name,category_id", "Tea|1", 2),
                    ("order_items", "order_id,menu_item_id", "1|1", 2),
                    ("payments", "order_id", "1", 2)}
    refs = {(r.child_table, r.fk_column, r.child_id, r.missing_id)
            for r in integrity.check_foreign_keys(t).collect()}
    assert refs == {("menu_items", "category_id", 3, 99), ("dine_orders", "customer_id", 2, 77),
                    ("dine_orders", "table_id", 2, 5),
                    ("order_status_history", "order_id", 2, 9),
                    ("reservations", "customer_id", 2, 8)}


def test_ingest_counts_add_up(spark, tmp_path):
    t = _faulty(spark)
    stats = {r.table_name: r for r in ingest_snapshot(t, str(tmp_path / "clean")).collect()}
    for r in stats.values():
        assert r.rows_read == r.rows_repeated + r.rows_quarantined + r.rows_written
    assert stats["order_status_history"].rows_repeated == 1
    assert stats["order_status_history"].rows_quarantined == 1
    assert stats["categories"].rows_written == 2


def test_delete_rows_honours_reference_actions(spark):
    t = _faulty(spark)
    guests = delete_rows(t, "customers", spark.createDataFrame([(1,), (50,)], "id long"))
    got = {r.id: (r.reason, r.cascaded, r.nulled) for r in guests.outcomes.collect()}
    assert got == {1: (None, 1, 1), 50: ("not_found", 0, 0)}
    assert guests.tables.dine_orders.filter("id = 1").first().customer_id is None
    assert guests.tables.reservations.count() == 1
    tables = delete_rows(t, "restaurant_tables", spark.createDataFrame([(1,), (3,)], "id long"))
    got = {r.id: r.reason for r in tables.outcomes.collect()}
    assert got == {1: "restricted", 3: None}
    assert {r.id for r in tables.tables.restaurant_tables.collect()} == {1, 2}


def test_written_tables_read_back_exactly(spark, data_dir, tmp_path):
    import os
    from tavola import schema as S
    from tavola.sources.io import write_tables
    from tavola.sources.storage import current_version
    from tavola.sources.tables import load_tables
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    target = str(tmp_path / "tables")
    write_tables(t, target)
    write_tables(t, target)  # a second write replaces the first as a whole
    folder = current_version(spark, target)
    for n in S.DOMAIN_TABLES:
        back = spark.read.parquet(f"{folder}/{n}.parquet")
        assert back.schema.simpleString() == t.get(n).schema.simpleString()
        assert back.exceptAll(t.get(n)).count() == 0 and t.get(n).exceptAll(back).count() == 0
