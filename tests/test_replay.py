"""The whole request log against a plain model that applies one request at a time."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from conftest import STAMP, make_tables, request, ts
from tavola import schema as S
from tavola.plans.replay import Replay, replay_request_log
from tavola.sources.io import read_written
from tavola.sources.storage import scratch_path

NOON = ts("2026-01-05T12:00:00")
SLOT = timedelta(minutes=90)


class Service:
    """The service's rules for one request at a time, on dictionaries."""

    def __init__(self, t):
        rows = lambda n: {r["id"]: r.asDict() for r in t.get(n).collect()}
        self.tables, self.items, self.orders = rows("restaurant_tables"), rows("menu_items"), rows("dine_orders")
        self.bookings, self.payments, self.lines = rows("reservations"), rows("payments"), rows("order_items")
        self.history = []

    def _active(self, table):
        return any(o["table_id"] == table and o["status"] in S.ACTIVE_ORDER_STATUSES
                   for o in self.orders.values())

    def _refresh(self, table, at):
        booked = any(b["table_id"] == table and b["status"] == "booked" and b["reservation_time"] >= at
                     for b in self.bookings.values())
        self._set(table, "occupied" if self._active(table) else "reserved" if booked else "available", at)

    def _set(self, table, status, at):
        self.tables[table].update(status=status, updated_at=at)

    def _total(self, order):
        return sum(x["quantity"] * x["unit_price_at_order"] for x in self.lines.values()
                   if x["order_id"] == order)

    def _move(self, order, status, at):
        o = self.orders[order]
        self.history.append((order, o["status"], status))
        o.update(status=status, updated_at=at)
        self._refresh(o["table_id"], at)

    def apply(self, method, path, body, at):
        """The reason for refusing a request, None if it was accepted."""
        parts = path.strip("/").split("/")
        body = json.loads(body) if body else {}
        target = int(parts[1]) if len(parts) > 1 else None
        if (method, parts[0], len(parts)) == ("POST", "menu", 1):
            if any((i["name"], i["category_id"]) == (body["name"], 1) for i in self.items.values()):
                return "constraint_violation"
            new = max(self.items) + 1
            self.items[new] = dict(id=new, name=body["name"], category_id=1, available=True,
                                   price=Decimal(str(body["price"])))
        elif parts[0] == "menu":
            if target not in self.items:
                return "item_not_found"
            self.items[target]["available"] = body["available"]
        elif parts[0] == "tables":
            if target not in self.tables:
                return "table_not_found"
            if body["status"] != "maintenance":
                self._refresh(target, at)
            elif self._active(target):
                return "active_order"
            else:
                self._set(target, "maintenance", at)
        elif (method, parts[0], len(parts)) == ("POST", "orders", 1):
            table = body["table_id"]
            cart = body["items"]
            if table not in self.tables:
                return "table_not_found"
            if self.tables[table]["status"] in ("occupied", "maintenance"):
                return "table_unavailable"
            if any(x["menu_item_id"] not in self.items for x in cart):
                return "unknown_item"
            if any(not self.items[x["menu_item_id"]]["available"] for x in cart):
                return "item_unavailable"
            new = max(self.orders) + 1
            self.orders[new] = dict(id=new, table_id=table, status="pending", updated_at=at)
            self.history.append((new, None, "pending"))
            for x in cart:
                line = max(self.lines) + 1
                self.lines[line] = dict(id=line, order_id=new, quantity=x["quantity"],
                                        unit_price_at_order=self.items[x["menu_item_id"]]["price"])
            self._set(table, "occupied", at)
        elif parts[0] == "orders":
            if target not in self.orders:
                return "order_not_found"
            now = self.orders[target]["status"]
            if method == "PUT":
                if (now, body["status"]) not in S.ORDER_TRANSITIONS:
                    return "invalid_transition"
                self._move(target, body["status"], at)
            elif method == "DELETE":
                if now not in S.ACTIVE_ORDER_STATUSES:
                    return "order_not_active"
                self._move(target, "cancelled", at)
            else:
                if any(p["order_id"] == target for p in self.payments.values()):
                    return "already_paid"
                if now != "served":
                    return "not_served"
                if self._total(target) <= 0:
                    return "constraint_violation"
                new = max(self.payments) + 1
                self.payments[new] = dict(id=new, order_id=target, amount=self._total(target))
                self._move(target, "paid", at)
        elif len(parts) == 1:
            table, when = body["table_id"], datetime.fromisoformat(body["reservation_time"].rstrip("Z"))
            if self.tables[table]["status"] == "maintenance":
                return "table_maintenance"
            if body["guest_count"] > self.tables[table]["capacity"]:
                return "over_capacity"
            if any(b["table_id"] == table and b["status"] == "booked"
                   and abs(b["reservation_time"] - when) <= SLOT for b in self.bookings.values()):
                return "slot_conflict"
            new = max(self.bookings) + 1
            self.bookings[new] = dict(id=new, table_id=table, status="booked", reservation_time=when,
                                      updated_at=at)
            self._refresh(table, at)
        else:
            if target not in self.bookings:
                return "reservation_not_found"
            self.bookings[target].update(status=body["status"], updated_at=at)
            self._refresh(self.bookings[target]["table_id"], at)
        return None


def log(draw, n):
    """Requests made up for the test. Many are for things that earlier ones create."""
    pick = draw.choice
    for seq in range(1, n + 1):
        order, booking = draw.randint(1, 26), draw.randint(1, 22)
        cart = [{"menu_item_id": pick([1, 1, 2, 3, 4, 5]), "quantity": draw.randint(1, 3)}]
        when = (NOON + timedelta(minutes=45 * draw.randint(0, 12))).strftime("%Y-%m-%dT%H:%M:%SZ")
        method, path, body = pick([
            ("POST", "/orders", {"table_id": draw.randint(1, 6), "items": cart, "customer_name": "A"}),
            ("POST", "/orders", {"table_id": draw.randint(1, 5), "items": cart}),
            ("PUT", f"/orders/{order}", {"status": pick(["preparing", "served", "served", "paid", "cancelled"])}),
            ("PUT", f"/orders/{order}", {"status": pick(["preparing", "served"])}),
            ("DELETE", f"/orders/{order}", None),
            ("POST", f"/orders/{order}/payment", {"payment_method": "cash"}),
            ("POST", "/reservations", {"table_id": draw.randint(1, 5), "guest_count": draw.randint(1, 5),
                                       "reservation_time": when, "customer_name": pick("BCD")}),
            ("PUT", f"/reservations/{booking}/status", {"status": pick(S.RESERVATION_STATUSES)}),
            ("PUT", f"/tables/{draw.randint(1, 6)}/status", {"status": pick(S.TABLE_STATUSES)}),
            ("PUT", f"/menu/{draw.randint(1, 6)}", {"available": draw.random() < 0.7}),
            ("POST", "/menu", {"name": pick("PQR"), "price": 3.5, "category_id": 1})])
        yield request(seq * 10, method, path, body and json.dumps(body),
                      NOON + timedelta(minutes=draw.randint(0, 600)))


def snapshot(spark, draw, requests):
    statuses = ["pending", "preparing", "served", "paid"]
    orders = [(i, None, draw.randint(1, 5), draw.choice(statuses), None, STAMP, STAMP) for i in range(1, 13)]
    bookings = [(i, 1, draw.randint(1, 5), NOON + timedelta(minutes=60 * i), 2,
                 draw.choice(S.RESERVATION_STATUSES), None, STAMP, STAMP) for i in range(1, 9)]
    return make_tables(
        spark, categories=[(1, "Mains", STAMP)], customers=[(1, "A", None, None, STAMP, STAMP)],
        menu_items=[(i, f"Dish {i}", Decimal("2.50"), 1, i != 3, STAMP, STAMP) for i in (1, 2, 3)],
        restaurant_tables=[(i, i, 4, s, STAMP, STAMP) for i, s in enumerate(
            ["available", "occupied", "reserved", "maintenance", "available"], 1)],
        dine_orders=orders, reservations=bookings,
        order_items=[(i, i, 1, 2, Decimal("2.50"), STAMP) for i in range(1, 12)],
        payments=[(1, 4, Decimal("5.00"), "cash", "completed", STAMP, STAMP)], api_requests=requests)


@pytest.mark.parametrize("seed, batches", [(1, 1), (2, 2)])
def test_equals_one_request_at_a_time(spark, seed, batches):
    draw = random.Random(seed)
    requests = list(log(draw, 90))
    odd = [request(9001, "PATCH", "/orders", None), request(9002, "PUT", "/orders/1", "{"),
           request(9003, "POST", "/orders", None), request(9002, "PUT", "/orders/1", "{")]
    t = snapshot(spark, draw, requests + odd)
    model = Service(t)
    wanted = {seq: model.apply(method, path, body, at.replace(tzinfo=None)) for seq, at, method, path, body in requests}
    wanted |= {9001: "unknown_request", 9002: "invalid_status", 9003: "invalid_items"}
    target = scratch_path(spark, "test")
    found = replay_request_log(t, target, batches).collect()
    assert len(found) == len(wanted)
    assert {r["seq"]: r["reason"] for r in found} == wanted
    assert all(r["accepted"] == (r["reason"] is None) for r in found)

    after = read_written(spark, target)
    for name, kept, columns in [
            ("restaurant_tables", model.tables, ["id", "status", "updated_at"]),
            ("dine_orders", model.orders, ["id", "table_id", "status", "updated_at"]),
            ("reservations", model.bookings, ["id", "table_id", "status", "reservation_time", "updated_at"]),
            ("payments", model.payments, ["id", "order_id", "amount"]),
            ("menu_items", model.items, ["id", "name", "price", "available"]),
            ("order_items", model.lines, ["id", "order_id", "quantity", "unit_price_at_order"])]:
        assert {tuple(r[c] for c in columns) for r in after.get(name).collect()} == {
            tuple(r[c] for c in columns) for r in kept.values()}, name
    steps = after.order_status_history.orderBy("id").collect()
    assert [(r["order_id"], r["old_status"], r["new_status"]) for r in steps] == model.history


def test_orders_for_one_free_table_are_settled_at_once(spark, monkeypatch):
    """Only the first of them can be accepted, so no round is spent on the others."""
    rounds = []
    judge = Replay._later_changes
    monkeypatch.setattr(Replay, "_later_changes", lambda self, won: (rounds.append(1), judge(self, won)))
    body = json.dumps({"table_id": 1, "items": [{"menu_item_id": 1, "quantity": 1}]})
    requests = [request(i, "POST", "/orders", body) for i in range(1, 6)]
    t = make_tables(spark, categories=[(1, "Mains", STAMP)],
                    menu_items=[(1, "Dish", Decimal("2.50"), 1, True, STAMP, STAMP)],
                    restaurant_tables=[(1, 1, 4, "available", STAMP, STAMP)], api_requests=requests)
    found = {r["seq"]: r["reason"] for r in Replay(t, t.api_requests).outcomes.collect()}
    assert found == {1: None} | {i: "table_unavailable" for i in range(2, 6)}
    assert len(rounds) == 1
