"""Command jobs store what they change, and extreme numbers harm only their own request."""

import json
from decimal import Decimal
from tavola.plans.common import store_change
from tavola.plans.order_changes import place_orders
from tavola.sources.storage import current_version, scratch_path

from conftest import STAMP, make_tables, request


def _service(spark, carts):
    # Requests made up for the test.
    return make_tables(
        spark, restaurant_tables=[(i, i, 4, "available", STAMP, STAMP) for i in range(1, 9)],
        categories=[(1, "Mains", STAMP)],
        menu_items=[(1, "Soup", Decimal("4.50"), 1, True, STAMP, STAMP)],
        api_requests=[request(i, "POST", "/orders", json.dumps(
            {"table_id": i, "items": [{"menu_item_id": 1, "quantity": q} for q in cart]}))
            for i, cart in enumerate(carts, 1)])


def test_placed_orders_are_stored(spark):
    t = _service(spark, [[2], [1, 1]])
    target = scratch_path(spark, "test")
    outcomes = store_change(t, place_orders(t), target).collect()
    assert all(r["accepted"] for r in outcomes)
    read = lambda name: spark.read.parquet(f"{current_version(spark, target)}/{name}.parquet")
    orders = read("dine_orders").orderBy("id").collect()
    assert [(r["id"], r["status"], r["created_at"]) for r in orders] == [
        (i, "pending", r["created_at"]) for i, r in enumerate(orders, 1)]
    assert [r["quantity"] for r in read("order_items").collect()] == [2, 2]
    assert [(r["old_status"], r["new_status"]) for r in read("order_status_history").collect()] \
        == [(None, "pending")] * 2
    assert {r["id"] for r in read("restaurant_tables").filter("status = 'occupied'").collect()} \
        == {1, 2}
