import json

from conftest import STAMP, make_tables, request
from tavola.sources import requests


def _menu(spark):
    cats = [(1, "Mains", STAMP)]
    items = [(1, "Coffee", __import__("decimal").Decimal("2.49"), 1, True, STAMP, STAMP),
             (2, "Cake", __import__("decimal").Decimal("6.99"), 1, True, STAMP, STAMP),
             (3, "Old", __import__("decimal").Decimal("1.00"), 1, False, STAMP, STAMP)]
    tables = [(1, 1, 4, "available", STAMP, STAMP), (2, 2, 4, "occupied", STAMP, STAMP)]
    return cats, items, tables


def _orders(spark, bodies):
    cats, items, tables = _menu(spark)
    log = [request(i + 1, "POST", "/orders", b if b is None or isinstance(b, str)
                   else json.dumps(b)) for i, b in enumerate(bodies)]
    return make_tables(spark, categories=cats, menu_items=items, restaurant_tables=tables,
                       api_requests=log)


def test_parse_requests_kinds_and_flags(spark):
    log = [request(1, "DELETE", "/orders/5", None),
           request(2, "PUT", "/orders/x7", json.dumps({"status": " Served"})),
           request(3, "POST", "/orders/3/payment", json.dumps({"payment_method": 1})),
           request(4, "GET", "/orders", None),
           request(4, "GET", "/orders", None)]
    t = make_tables(spark, api_requests=log)
    got = {r.seq: r for r in requests.parse_requests(t).collect()}
    assert len(got) == 4
    assert (got[1].kind, got[1].target_id, got[1].body_ok) == ("cancel_order", 5, True)
    assert (got[2].kind, got[2].target_id, got[2].status) == ("advance_order", None, " Served")
    assert (got[3].kind, got[3].payment_method) == ("record_payment", None)
    assert got[4].kind == "unknown"


def test_a_body_is_one_whole_json_object(spark):
    # bodies damaged on purpose
    bodies = ['{"status":"paid"} junk', '{"status":"paid","status":"served"}', '{"status":"a"},{}',
              '{}] x', "", '{"status":', "[]", ' {"status":"b"}\n']
    t = make_tables(spark, api_requests=[request(i, "PUT", "/orders/1", b)
                                         for i, b in enumerate(bodies)])
    got = {r.seq: r.status for r in requests.parse_requests(t).collect() if r.body_ok}
    assert got == {1: "served", 7: "b"}


def test_contacts_trim_and_lower(spark):
    body = {"customer_name": "  Ana\t", "customer_phone": "  ",
            "customer_email": " A@X.COM ", "table_id": 1, "items": []}
    t = make_tables(spark, api_requests=[request(1, "POST", "/orders", json.dumps(body)),
                                         request(2, "POST", "/orders", json.dumps({"x": 1}))])
    got = {r.seq: r for r in requests.normalize_contacts(t).collect()}
    assert (got[1].name, got[1].phone, got[1].email, got[1].anonymous) == \
        ("Ana", None, "a@x.com", False)
    assert got[2].anonymous


def test_clean_contacts_on_plain_columns(spark):
    # made-up contact rows for the test
    df = spark.createDataFrame([(" Bo ", "\t", " X@Y.ORG\n"), (None, " ", "")],
                               "name string, phone string, email string")
    rows = requests.clean_contacts(df).collect()
    assert (rows[0].name, rows[0].phone, rows[0].email, rows[0].anonymous) == \
        ("Bo", None, "x@y.org", False)
    assert rows[1].anonymous


def test_load_tables_rejects_a_type_mismatch(spark, tmp_path):
    import pytest
    from tavola.sources.tables import SchemaMismatch, load_tables
    spark.createDataFrame([("1", "Drinks")], "id string, name string").write.parquet(
        str(tmp_path / "categories.parquet"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, str(tmp_path)).categories
