"""Merged guests and the night's run, stored and read back."""

from datetime import timedelta
from decimal import Decimal

import pytest

from conftest import STAMP, make_tables, request
from tavola.plans import nightly
from tavola.plans.common import store_change
from tavola.plans.guest_merge import merge_guests
from tavola.sources.io import read_written
from tavola.sources.storage import scratch_path


def test_merged_guests_are_stored(spark):
    # Guests and their contacts are made up for the test.
    guests = [(1, "Ann", " 555 ", None, STAMP, STAMP), (2, "A.", "555", "ANN@x.org", STAMP, STAMP),
              (3, "Bob", "", "ann@x.org ", STAMP, STAMP), (4, "Cy", None, " ", STAMP, STAMP)]
    orders = [(i, c, 1, "paid", None, STAMP, STAMP) for i, c in enumerate([1, 2, 3, 3, None, 99], 1)]
    bookings = [(1, 3, 1, STAMP, 2, "booked", None, STAMP, STAMP)]
    t = make_tables(spark, customers=guests, dine_orders=orders, reservations=bookings)
    target = scratch_path(spark, "test")
    out = {tuple(r) for r in store_change(t, merge_guests(t), target).collect()}
    assert out == {(1, "Ann", "555", "ann@x.org", 3, 4, 1), (4, "Cy", None, None, 1, 0, 0)}
    after = read_written(spark, target)
    assert {(r["id"], r["name"], r["phone"], r["email"]) for r in after.customers.collect()} == {
        (1, "Ann", "555", "ann@x.org"), (4, "Cy", None, None)}
    assert {r["id"]: r["customer_id"] for r in after.dine_orders.collect()} == {
        1: 1, 2: 1, 3: 1, 4: 1, 5: None, 6: 99}
    assert after.reservations.first()["customer_id"] == 1


def test_a_failed_night_leaves_the_last_one_readable(spark, monkeypatch):
    paid = STAMP + timedelta(hours=1)
    t = make_tables(
        spark, restaurant_tables=[(1, 1, 4, "occupied", STAMP, STAMP)], categories=[(1, "Mains", STAMP)],
        menu_items=[(1, "Soup", Decimal("4.50"), 1, True, STAMP, STAMP), (2, "?", Decimal("0.00"), 1, True, STAMP, STAMP)],
        dine_orders=[(1, None, 1, "served", None, STAMP, STAMP)],
        order_items=[(1, 1, 1, 2, Decimal("4.50"), STAMP)],
        api_requests=[request(1, "POST", "/orders/1/payment", '{"payment_method": "cash"}', paid)])
    published = scratch_path(spark, "test-published")
    rows = {r["table_name"]: tuple(r)[1:] for r in nightly.nightly_refresh(
        t, scratch_path(spark, "test"), published).collect()}
    assert rows["menu_items"] == (2, 0, 1, 0, 0, 1)
    assert rows["payments"] == (0, 0, 0, 1, 0, 1)
    assert rows["dine_orders"] == (1, 0, 0, 0, 1, 1) == rows["restaurant_tables"]

    def revenue():
        return [(r["date"], r["daily_revenue"]) for r in nightly.read_published(
            t, published, "report_daily_revenue").collect()]

    first = revenue()
    assert first == [(paid.date(), Decimal("9.00"))]
    monkeypatch.setitem(nightly.REPORTS, "table_usage", lambda t: t.dine_orders.selectExpr(
        "raise_error('stopped') AS x"))
    with pytest.raises(Exception, match="stopped"):
        nightly.nightly_refresh(t.replace(payments=t.payments), scratch_path(spark, "test"), published)
    assert revenue() == first
    assert nightly.read_published(t, published, "quarantine").count() == 1
