"""The copy without guest contacts. All guests and requests here are made up for the test."""

import json

from conftest import STAMP, make_tables, request
from tavola.plans.sharing import share_safe_copy
from tavola.sources.io import read_written


def test_contacts_are_replaced_and_links_kept(spark, tmp_path):
    bodies = [
        '{"customer_name": " ANN ", "customer_phone": 5, "notes": "by Ann", "items": [{"menu_item_id": 1}]}',
        '{"customer_email": "Ann@x.org", "customer_email": " ann@X.org\\n", "table_id": 2.5}',
        '{"customer_name": "Ann"', '[1]', None, '{}']
    log = [request(i, "POST", "/orders", b) for i, b in enumerate(bodies)]
    t = make_tables(
        spark, customers=[(1, "Ann", " 555 ", "ann@x.org", STAMP, STAMP), (2, " ", None, "555", STAMP, STAMP)],
        dine_orders=[(1, 1, 1, "paid", "for Ann", STAMP, STAMP)],
        reservations=[(1, 1, 1, STAMP, 2, "booked", "for Ann", STAMP, STAMP)],
        api_requests=log + log[:1])
    guests = spark.createDataFrame([(1, "aNN ", "555", "bob@x.org", STAMP, STAMP)], t.customers.schema)

    def run(secret):
        rows = share_safe_copy(t, guests, secret, str(tmp_path / secret)).collect()
        assert len(rows) == 6
        return {(r["source"], r["id"]): r for r in rows}

    rows, other = run("one"), run("two")
    ann, again = rows["customers", 1], rows["guest_snapshot", 1]
    assert ann["name"] == again["name"] == rows["api_requests", 0]["name"] != other["customers", 1]["name"]
    assert ann["phone"] == again["phone"] and len(ann["phone"]) == 20
    assert ann["email"] == rows["api_requests", 1]["email"] != again["email"]
    assert rows["customers", 2]["name"] is None and rows["customers", 2]["email"][:20] != ann["phone"]
    assert rows["api_requests", 0]["phone"] is None and tuple(rows["api_requests", 5])[2:] == (None,) * 3

    copy = read_written(spark, str(tmp_path / "one"))
    sent = {r["seq"]: r["body"] and json.loads(r["body"]) for r in copy.api_requests.collect()}
    assert copy.api_requests.count() == 7 and [sent[i] for i in (2, 3, 4, 5)] == [None, None, None, {}]
    assert sent[0] == {"customer_name": ann["name"], "customer_phone": None, "notes": None,
                       "items": [{"menu_item_id": 1}]}
    assert sent[1] == {"customer_email": ann["email"], "table_id": 2.5}
    assert copy.dine_orders.first()["notes"] is None and copy.reservations.first()["notes"] is None
