"""The set-based command plans against plain one-at-a-time models on a real snapshot.

The models take the parsed requests (so they test the serial logic, not JSON
parsing) and walk them in seq order, keeping state in dictionaries.
"""

import os
from collections import defaultdict

import pytest

from tavola import schema as S
from tavola.plans import  order_changes
from tavola.sources import requests
from tavola.sources.tables import load_tables


@pytest.fixture(scope="module")
def snap(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


def _parsed(t, kind):
    return sorted((r for r in requests.parse_requests(t).collect() if r.kind == kind),
                  key=lambda r: r.seq)


ALLOWED = set(S.ORDER_TRANSITIONS)


def test_advance_orders_serial(snap):
    status = {r.id: r.status for r in snap.dine_orders.collect()}
    want = {}
    for r in _parsed(snap, "advance_order"):
        cur = status.get(r.target_id)
        if r.status not in S.ORDER_STATUSES:
            want[r.seq] = ("invalid_status", cur)
        elif cur is None:
            want[r.seq] = ("order_not_found", None)
        elif (cur, r.status) not in ALLOWED:
            want[r.seq] = ("invalid_transition", cur)
        else:
            want[r.seq] = (None, cur)
            status[r.target_id] = r.status
    got = {r.seq: (r.reason, r.old_status)
           for r in order_changes.advance_orders(snap).outcomes.collect()}
    assert got == want


def test_cancel_orders_serial(snap):
    status = {r.id: r.status for r in snap.dine_orders.collect()}
    want = {}
    for r in _parsed(snap, "cancel_order"):
        cur = status.get(r.target_id)
        if cur is None:
            want[r.seq] = ("order_not_found", None)
        elif cur not in S.ACTIVE_ORDER_STATUSES:
            want[r.seq] = ("order_not_active", cur)
        else:
            want[r.seq] = (None, cur)
            status[r.target_id] = "cancelled"
    got = {r.seq: (r.reason, r.old_status)
           for r in order_changes.cancel_orders(snap).outcomes.collect()}
    assert got == want


def test_record_payments_serial(snap):
    status = {r.id: r.status for r in snap.dine_orders.collect()}
    paid = {r.order_id for r in snap.payments.collect()}
    totals = defaultdict(int)
    for r in snap.order_items.collect():
        totals[r.order_id] += r.quantity * r.unit_price_at_order
    want = {}
    for r in _parsed(snap, "record_payment"):
        o = r.target_id
        if r.payment_method not in S.PAYMENT_METHODS:
            want[r.seq] = "invalid_method"
        elif o not in status:
            want[r.seq] = "order_not_found"
        elif o in paid:
            want[r.seq] = "already_paid"
        elif status[o] != "served":
            want[r.seq] = "not_served"
        elif not 0 < totals[o] <= 99999999.99:
            want[r.seq] = "constraint_violation"
        else:
            want[r.seq] = None
            paid.add(o)
            status[o] = "paid"
    got = {r.seq: r.reason for r in order_changes.record_payments(snap).outcomes.collect()}
    assert got == want


@pytest.mark.parametrize("plan", [order_changes.place_orders,
                                  order_changes.advance_orders,
                                  ])
def test_outcomes_do_not_depend_on_partitioning(spark, data_dir, plan):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in plan(t).outcomes.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
