"""Results of reports, listings and audits on a small venue made up for these tests."""

import json
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from conftest import STAMP, make_tables, request, ts
from tavola import schema as S
from tavola.operators import integrity, menu, orders, reports, reservations
from tavola.sources import io

T1, T2, T3, T4 = (STAMP + timedelta(hours=h) for h in range(1, 5))
LAST_NIGHT, MIDNIGHT = ts("2025-12-31T20:00:00"), ts("2026-01-01T00:00:00")


@pytest.fixture(scope="module")
def venue(spark):
    own = (STAMP, STAMP)
    booking = lambda i, guest, table, at, status: (i, guest, table, at, 2, status, None, *own)
    payment = lambda i, order, amount, status: (i, order, D(amount), "cash", status, *own)
    cart = lambda seq, *items: request(seq, "POST", "/orders", json.dumps({
        "items": [{"menu_item_id": i, "quantity": n} for i, n in items]}))
    return make_tables(
        spark,
        categories=[(1, "Mains", STAMP), (3, "Drinks", STAMP), (2, "Drinks", STAMP),
                    (4, "Empty", STAMP)],
        menu_items=[(1, "Tea", D("2.00"), 2, True, *own), (2, "Cake", D("3.50"), 1, True, *own),
                    (5, "Ale", D("5.00"), 2, True, *own), (3, "Ale", D("4.00"), 2, False, *own),
                    (4, "Ghost", D("1.00"), 99, True, *own)],
        customers=[(1, "Ana", None, None, *own)],
        restaurant_tables=[(1, 10, 4, "available", *own), (2, 20, 2, "occupied", *own),
                           (3, 30, 6, "maintenance", *own), (4, 5, 2, "reserved", *own),
                           (5, 7, 2, "Available", *own), (6, 8, 2, "available", *own),
                           (7, 40, 2, "available", *own)],
        dine_orders=[(i, guest, table, status, None, *own) for i, guest, table, status in [
            (1, 1, 1, "paid"), (2, None, 1, "served"), (3, 9, 2, "cancelled"),
            (4, 1, 99, "pending"), (5, 1, 4, "paid"), (6, 1, 5, "paid"), (7, 1, 5, "paid")]],
        order_items=[(3, 1, 2, 1, D("3.00"), STAMP), (1, 1, 1, 2, D("1.50"), STAMP),
                     (2, 1, 99, 1, D("9.00"), STAMP), (4, 5, 2, 1, D("3.50"), STAMP)],
        order_status_history=[
            (1, 1, None, "pending", T1), (2, 1, "pending", "preparing", T2),
            (3, 1, "preparing", "served", T3), (4, 1, "served", "paid", T4),
            (4, 1, "served", "paid", T4), (5, 2, None, "pending", T1),
            (6, 2, "pending", "served", T2), (7, 3, None, "pending", T1),
            (8, 3, "served", "cancelled", T2), (9, 4, None, "pending", T1),
            (10, 60, None, "pending", T1)],
        payments=[payment(1, 1, "15.00", "completed"), payment(2, 5, "3.00", "completed"),
                  payment(3, 7, "1.00", "refunded"), payment(4, 2, "1.00", "completed"),
                  payment(5, 2, "2.00", "completed"), payment(6, 3, "0.00", "completed"),
                  payment(7, 50, "1.00", "completed")],
        reservations=[booking(1, 1, 4, LAST_NIGHT, "booked"), booking(2, 1, 6, MIDNIGHT, "booked"),
                      booking(3, 1, 7, T1 + timedelta(days=99), "Booked"),
                      booking(4, 1, 1, T1 + timedelta(days=99), "completed"),
                      booking(5, 8, 1, T1, "booked"), booking(6, 1, 2, T2, "booked"),
                      booking(7, 1, 3, T1 + timedelta(days=99), "booked"),
                      booking(8, 1, 7, LAST_NIGHT, "booked")],
        api_requests=[cart(1, (1, 2), (3, 1), (1, 1), (4, 1)), cart(2, (3, 1)), cart(3)])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_menu_reports(venue):
    assert [r.id for r in menu.category_listing(venue).collect()] == [2, 3, 4, 1]
    assert [r.id for r in menu.orderable_menu(venue).collect()] == [5, 1, 2]
    assert rows(menu.menu_availability_stats(venue)) == [(4, 3, 1)]
    assert rows(menu.menu_by_category(venue)) == [
        (2, "Drinks", [(3, "Ale", D("4.00"), False), (5, "Ale", D("5.00"), True),
                       (1, "Tea", D("2.00"), True)]),
        (1, "Mains", [(2, "Cake", D("3.50"), True)])]


def test_bills_leave_out_unknown_items(venue):
    bills = {r[0]: tuple(r)[1:] for r in orders.order_bills(venue).collect()}
    assert bills.keys() == {1, 2, 3, 5, 6, 7}
    assert bills[1] == ("paid", 10, "Ana", [("Tea", 2, D("1.50"), D("3.00")),
                                            ("Cake", 1, D("3.00"), D("3.00"))], D("6.00"), 2)
    assert bills[2] == ("served", 10, None, [], D("0.00"), 0)


def test_payments_that_disagree_with_their_order(venue):
    assert set(rows(integrity.payment_reconciliation(venue))) == {
        (2, "served", D("0.00"), D("3.00"), 2, "multiple_payments"),
        (3, "cancelled", D("0.00"), D("0.00"), 1, "unpaid_order"),
        (5, "paid", D("3.50"), D("3.00"), 1, "amount_mismatch"),
        (6, "paid", D("0.00"), None, 0, "no_payment"),
        (7, "paid", D("0.00"), None, 1, "not_completed"),
        (50, None, D("0.00"), D("1.00"), 1, "orphan_payment")}


def test_booking_reports(venue):
    upcoming = reservations.upcoming_reservations(venue).collect()
    assert [(r.id, r.customer_name, r.table_number) for r in upcoming] == [
        (6, "Ana", 20), (1, "Ana", 5), (8, "Ana", 40), (2, "Ana", 8)]
    assert rows(reports.operations_stats(venue)) == [(6, 1, 3)]


def test_exports_hold_each_row_once(venue):
    counts = dict(rows(io.table_row_counts(venue)))
    assert counts == {"categories": 4, "restaurant_tables": 7, "menu_items": 5, "customers": 1,
                      "dine_orders": 7, "order_items": 4, "order_status_history": 10,
                      "payments": 7, "reservations": 8}
    dump = {(r.table_name, r.id): json.loads(r.row_json) for r in io.dump_tables(venue).collect()}
    assert len(dump) == sum(counts.values())
    first = dump["order_status_history", 1]
    assert list(first) == S.SCHEMAS["order_status_history"].names
    assert first["old_status"] is None and datetime.fromisoformat(first["changed_at"]) == T1
    assert D(str(dump["menu_items", 2]["price"])) == D("3.50")


def test_audit_counts_findings_per_rule(spark):
    own = (STAMP, STAMP)
    t = make_tables(
        spark, customers=[(1, None, "5", None, *own), (2, None, "5", None, *own),
                          (3, "A", "6", None, *own), (4, "B", "6", None, *own)],
        dine_orders=[(1, 9, 8, "paid", None, *own), (2, 9, 8, "paid", None, *own)])
    assert set(rows(integrity.integrity_audit(t))) == {
        ("constraint", "customers", "not_null:name", 2), ("unique", "customers", "phone", 2),
        ("reference", "dine_orders", "customer_id", 2), ("reference", "dine_orders", "table_id", 2)}
