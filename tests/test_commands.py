import json
from decimal import Decimal

from conftest import STAMP, make_tables, request
from tavola.plans import  order_changes

TABLES = [(1, 1, 4, "available", STAMP, STAMP), (2, 2, 2, "available", STAMP, STAMP)]


def _book(spark, times):
    log = [request(i + 1, "POST", "/reservations", json.dumps(
        {"table_id": 1, "guest_count": 2, "reservation_time": tm, "customer_name": f"g{i}"}))
        for i, tm in enumerate(times)]
    return make_tables(spark, restaurant_tables=TABLES, api_requests=log)


def _order_state(spark, status, log):
    orders = [(10, None, 1, status, None, STAMP, STAMP)]
    lines = [(1000, 10, 1, 2, Decimal("2.49"), STAMP), (1001, 10, 2, 1, Decimal("6.99"), STAMP)]
    return make_tables(spark, restaurant_tables=TABLES, dine_orders=orders, order_items=lines,
                       api_requests=log)


def test_status_updates_follow_allowed_path(spark):
    log = [request(1, "PUT", "/orders/10", json.dumps({"status": "preparing"})),
           request(2, "PUT", "/orders/10", json.dumps({"status": "paid"})),
           request(3, "PUT", "/orders/10", json.dumps({"status": "served"})),
           request(4, "PUT", "/orders/10", json.dumps({"status": "served"})),
           request(5, "PUT", "/orders/99", json.dumps({"status": "served"})),
           request(6, "PUT", "/orders/10", json.dumps({"status": "done"}))]
    ch = order_changes.advance_orders(_order_state(spark, "pending", log))
    got = {r.seq: (r.reason, r.old_status) for r in ch.outcomes.collect()}
    assert got == {1: (None, "pending"), 2: ("invalid_transition", "preparing"),
                   3: (None, "preparing"), 4: ("invalid_transition", "served"),
                   5: ("order_not_found", None), 6: ("invalid_status", "served")}
    assert ch.tables.dine_orders.first().status == "served"
    assert ch.tables.order_status_history.count() == 2


def test_payment_once_for_the_full_total(spark):
    log = [request(1, "POST", "/orders/10/payment", json.dumps({"payment_method": "cash"})),
           request(2, "POST", "/orders/10/payment", json.dumps({"payment_method": "cash"})),
           request(3, "POST", "/orders/10/payment", json.dumps({"payment_method": "Card"}))]
    ch = order_changes.record_payments(_order_state(spark, "served", log))
    got = {r.seq: (r.reason, r.amount) for r in ch.outcomes.collect()}
    assert got == {1: (None, Decimal("11.97")), 2: ("already_paid", None),
                   3: ("invalid_method", None)}
    assert ch.tables.dine_orders.first().status == "paid"


def test_cancel_served_but_not_paid(spark):
    log = [request(1, "DELETE", "/orders/10", None), request(2, "DELETE", "/orders/10", None)]
    got = {r.seq: r.reason for r in order_changes.cancel_orders(
        _order_state(spark, "served", log)).outcomes.collect()}
    assert got == {1: None, 2: "order_not_active"}
    got = {r.seq: r.reason for r in order_changes.cancel_orders(
        _order_state(spark, "paid", log)).outcomes.collect()}
    assert got == {1: "order_not_active", 2: "order_not_active"}


def test_second_order_for_a_table_is_refused(spark):
    menu = [(1, "Coffee", Decimal("2.49"), 1, True, STAMP, STAMP)]
    cats = [(1, "Drinks", STAMP)]
    body = {"table_id": 1, "items": [{"menu_item_id": 1, "quantity": 2}]}
    log = [request(1, "POST", "/orders", json.dumps(body)),
           request(2, "POST", "/orders", json.dumps({"table_number": 1, "items": [
               {"menu_item_id": 5, "quantity": 1}]}))]
    t = make_tables(spark, restaurant_tables=TABLES, menu_items=menu, categories=cats,
                    api_requests=log)
    ch = order_changes.place_orders(t)
    got = {r.seq: (r.reason, r.total) for r in ch.outcomes.collect()}
    assert got == {1: (None, Decimal("4.98")), 2: ("table_unavailable", None)}
    assert ch.tables.restaurant_tables.filter("id = 1").first().status == "occupied"
    assert ch.tables.order_items.count() == 1


def test_menu_additions_and_availability_use_row_changes(spark):
    cats = [(1, "Drinks", STAMP)]
    menu = [(1, "Tea", Decimal("2.00"), 1, True, STAMP, STAMP)]
    log = [request(1, "POST", "/menu", json.dumps({"name": " Tea ", "price": 3, "category_id": 1})),
           request(2, "POST", "/menu", json.dumps({"name": "Mate", "price": "2.005",
                                                   "category_id": 1})),
           request(3, "POST", "/menu", json.dumps({"name": "Mate", "price": 4, "category_id": 1})),
           request(4, "POST", "/menu", json.dumps({"name": "Chai", "price": 0.001,
                                                   "category_id": 1})),
           request(5, "PUT", "/menu/1", json.dumps({"available": False})),
           request(6, "PUT", "/menu/1", json.dumps({"available": "true"}))]
    from tavola.plans import menu_changes
    t = make_tables(spark, categories=cats, menu_items=menu, api_requests=log)
    added = menu_changes.add_menu_items(t)
    got = {r.seq: (r.reason, r.price) for r in added.outcomes.collect()}
    assert got == {1: ("constraint_violation", Decimal("3.00")), 2: (None, Decimal("2.01")),
                   3: ("constraint_violation", Decimal("4.00")),
                   4: ("constraint_violation", Decimal("0.00"))}
    rows = {r.id: (r.name, r.price, r.available) for r in added.tables.menu_items.collect()}
    assert rows[2] == ("Mate", Decimal("2.01"), True)
    flipped = menu_changes.set_menu_availability(t)
    got = {r.seq: r.reason for r in flipped.outcomes.collect()}
    assert got == {5: None, 6: "invalid_availability"}
    assert flipped.tables.menu_items.first().available is False


def test_extreme_prices(spark):
    from tavola.plans import menu_changes
    prices = ['"1e30"', "1e30", "1e-25", '"1e-25"', '"2.5"', '"-1e30"', '"NaN"', '"5d"', "0", "1e999"]
    t = make_tables(spark, categories=[(1, "Tea", STAMP)], api_requests=[
        request(i, "POST", "/menu", f'{{"name": "Tea {i}", "category_id": 1, "price": {p}}}')
        for i, p in enumerate(prices)])
    got = {r.seq: (r.reason, r.price) for r in menu_changes.add_menu_items(t).outcomes.collect()}
    breach, invalid = "constraint_violation", ("invalid_price", None)
    assert [got[i] for i in range(9)] == [
        (breach, None), (breach, None), (breach, Decimal(0)), (breach, Decimal(0)),
        (None, Decimal("2.50")), invalid, invalid, invalid, invalid]
    assert got[9][0] in ("invalid_price", "invalid_body")
