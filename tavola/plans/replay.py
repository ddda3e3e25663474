"""Applying the write-request log to the stored tables in true arrival order.

Every request is judged by the state that the requests before it left, whatever their
kind: an order can be paid once an earlier update has served it, and a table is free again
once its last order is cancelled. Nothing is applied one at a time, though:

* Menu requests depend on other menu requests only, and are settled first.
* An order moves forward at most three times, so three rounds settle all changes of the
  stored orders. Stored reservations take any status.
* New orders, new bookings and maintenance depend on each other through their table. All
  that could be accepted at all are judged at once by the outcomes of the round before,
  until no outcome changes. Each round settles at least the earliest open request, and
  usually nearly all of them: a new order keeps its table, so that few requests can turn on
  each other. The last round's outcomes are those of one-at-a-time application. They then
  give the reasons of all refusals.

The tables are then built once, from all accepted requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tavola import schema as S
from tavola.functions.bands import band_pairs, has_neighbour
from tavola.functions.json_fields import is_object, json_bool, json_string
from tavola.functions.positions import latest_before, rank_positions
from tavola.functions.text import clean_text
from tavola.operators.orders import order_totals
from tavola.operators.validation import booking_requests, order_requests, resolve_tables, \
    transition_allowed
from tavola.plans.bookings import PAUSES, WINDOW_SECONDS, clusters, kept_with_pauses
from tavola.plans.common import max_id, rank_by, with_new_ids
from tavola.plans.customers import resolve_contacts
from tavola.plans.menu_changes import add_menu_items
from tavola.plans.rows import update_rows
from tavola.plans.seating_changes import refresh_tables
from tavola.sources.io import read_written, write_changes
from tavola.sources.requests import commands, contact_columns
from tavola.sources.storage import at_once, stored_step
from tavola.sources.tables import Tables

TOTAL = "decimal(20,2)"
OUTCOMES = "seq bigint, kind string, accepted boolean, reason string"
NEVER = (1 << 62)
FORWARD_STEPS = 3
ORDER_CHANGES = ("advance_order", "cancel_order", "record_payment")


def _union(*frames: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _notes(v: Column) -> Column:
    raw = json_string(v, "$.notes")
    return F.when(clean_text(raw).isNotNull(), raw)


class Replay:
    """One batch of requests, judged against the tables that they found.

    `pos` is a request's place in the batch, counted from 1. `outcomes` has one row per
    request, `tables` the tables afterwards.
    """

    def __init__(self, t: Tables, batch: DataFrame):
        log = rank_by(batch.dropDuplicates(["seq"]), ["seq"], "pos")
        self.t = t.replace(api_requests=stored_step(log))
        self.log = stored_step(commands(self.t).select("seq", "pos", "issued_at", "kind",
                                                       "target_id", "v"))
        self.kinds = {r["kind"] for r in self.log.select("kind").distinct().collect()}
        self.places = self.t.api_requests.select("seq", "pos")
        _, carts, *_ = at_once(
            self.t.spark, self._menu, self._carts, self._order_changes, self._reservations)
        self._placing(carts)
        self._seating()
        self._settle()

    def _of(self, *kinds: str) -> DataFrame:
        return self.log.filter(F.col("kind").isin(*kinds))

    def _for(self, df: DataFrame, *kinds: str) -> DataFrame:
        """`df`, or no rows (and so no work for Spark) if the batch has none of the `kinds`."""
        return df if self.kinds.intersection(kinds) else df.filter(F.lit(False))

    def _asked(self, field: str) -> Column:
        return F.when(is_object(F.col("v")), json_string(F.col("v"), f"$.{field}"))

    # Menu
    def _menu(self) -> None:
        """Items with the position they exist from, and judged availability requests."""
        added = stored_step(self._for(add_menu_items(self.t).outcomes, "add_menu_item"))
        fresh = added.filter("accepted").join(self.log.select("seq", "pos", "issued_at"), "seq")
        fresh = self._for(fresh, "add_menu_item")
        self.new_items = stored_step(with_new_ids(fresh, self.t.menu_items, ["seq"]))
        items = _union(
            self.t.menu_items.select("id", "price", "available", F.lit(0).cast("long").alias("born")),
            self.new_items.select("id", "price", "available", F.col("pos").alias("born")))
        asked = self._of("set_menu_availability").select(
            "seq", "pos", "issued_at", "kind", F.col("target_id").alias("id"),
            F.when(is_object(F.col("v")), json_bool(F.col("v"), "$.available")).alias("wanted"))
        known = F.coalesce(F.col("born") < F.col("pos"), F.lit(False))
        self.switched = stored_step(asked.join(items.select("id", "born"), "id", "left").withColumn(
            "reason", F.when(F.col("wanted").isNull(), "invalid_availability")
            .when(~known, "item_not_found")))
        self.items = items
        self.menu_outcomes = _union(added.select("seq", F.lit("add_menu_item").alias("kind"), "reason"),
                                    self.switched.select("seq", "kind", "reason"))

    def _cart_checks(self, carts: DataFrame) -> DataFrame:
        """Per cart, the first reason in its items at its own position, and its total."""
        lines = carts.select("pos", F.explode("cart").alias("l")).select(
            "pos", F.col("l.menu_item_id").alias("id"), "l.quantity", "l.line_no")
        switches = self.switched.filter("reason is null").select(
            "id", "pos", F.col("wanted").alias("now"))
        j = latest_before(lines, switches, "id", "pos", "now").join(self.items, "id", "left")
        known = F.coalesce(F.col("born") < F.col("pos"), F.lit(False))
        return j.groupBy("pos").agg(
            F.max(~known).alias("unknown"),
            F.max(known & ~F.coalesce("now", "available")).alias("unavailable"),
            F.sum((F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast(TOTAL))
            .cast(TOTAL).alias("total")).select(
                "pos", "total", F.when(F.col("unknown"), "unknown_item")
                .when(F.col("unavailable"), "item_unavailable").alias("item_reason"))

    # Orders
    def _carts(self) -> DataFrame:
        """Requests for new orders, with their carts and tables."""
        reqs = resolve_tables(order_requests(self.t), self.t).join(self.places, "seq")
        return self._for(reqs, "place_order")

    def _placing(self, reqs: DataFrame) -> None:
        """Requests for new orders, judged by all but the state of their table."""
        v = F.col("v")
        checks = self._cart_checks(reqs.filter(F.col("cart").isNotNull()))
        early = (F.when(F.col("cart").isNull(), "invalid_items")
                 .when(F.col("req_table_id").isNull() & F.col("req_table_number").isNull(),
                       "table_required")
                 .when(F.col("table_id").isNull(), "table_not_found"))
        self.placing = stored_step(reqs.join(checks, "pos", "left").select(
            "seq", "pos", "issued_at", F.lit("place_order").alias("kind"), "table_id",
            early.alias("early"), "item_reason", "total", "cart",
            F.when(is_object(v), _notes(v)).alias("notes"), *contact_columns(v)))

    def _order_changes(self) -> None:
        """Requests on orders that exist; those on stored orders are judged."""
        asked = F.when(F.col("kind") == "record_payment", self._asked("payment_method")) \
            .otherwise(self._asked("status"))
        asks = self._of(*ORDER_CHANGES).select(
            "seq", "pos", "issued_at", "kind", F.col("target_id").alias("order_id"),
            asked.alias("asked"))
        self.top_order = max_id(self.t.dine_orders).first()[0]
        later = F.coalesce(F.col("order_id") > self.top_order, F.lit(False))
        asks = stored_step(asks.withColumn("later", later))
        self.later_asks = asks.filter("later").drop("later")
        asks = asks.filter("not later").drop("later")
        ids = asks.select("order_id").distinct()
        totals = order_totals(self.t.replace(
            dine_orders=self.t.dine_orders.join(ids.withColumnRenamed("order_id", "id"), "id", "left_semi"),
            order_items=self.t.order_items.join(ids, "order_id", "left_semi")))
        has_payment = self.t.payments.select("order_id", F.lit(True).alias("has_payment")).distinct()
        stored = (self.t.dine_orders.select(F.col("id").alias("order_id"), "table_id", "status",
                                            F.lit(0).cast("long").alias("born"))
                  .join(ids, "order_id", "left_semi")
                  .join(totals.select("order_id", "total"), "order_id", "left")
                  .join(has_payment, "order_id", "left"))
        stored = stored_step(self._for(stored, *ORDER_CHANGES))
        self.order_asks = stored_step(judge_order_changes(asks, stored))
        ended = self.order_asks.filter(F.col("new_status").isin("paid", "cancelled")).select(
            F.col("order_id").alias("id"), F.col("pos").alias("ended"))
        self.stored_until = (self.t.dine_orders.filter(F.col("status").isin(*S.ACTIVE_ORDER_STATUSES))
                             .join(ended, "id", "left").groupBy("table_id")
                             .agg(F.max(F.coalesce("ended", F.lit(NEVER))).alias("busy_until")))

    # Reservations
    def _reservations(self) -> None:
        """Booking and reservation status requests; those on stored ones are judged."""
        v = F.col("v")
        reqs = booking_requests(self.t).join(self.places, "seq")
        reqs = self._for(reqs, "book_reservation")
        early = F.when(~F.col("reason").isin("table_maintenance", "over_capacity"), F.col("reason"))
        self.booking = stored_step(reqs.select(
            "seq", "pos", "issued_at", F.lit("book_reservation").alias("kind"), "table_id",
            "reservation_time", "guest_count", early.alias("early"),
            (F.col("guest_count") > F.col("capacity")).alias("over"), _notes(v).alias("notes"),
            "name", "phone", "email", "anonymous"))
        asks = self._of("set_reservation_status").select(
            "seq", "pos", "issued_at", "kind", F.col("target_id").alias("id"),
            self._asked("status").alias("asked"))
        self.top_reservation = max_id(self.t.reservations).first()[0]
        later = F.coalesce(F.col("id") > self.top_reservation, F.lit(False))
        self.later_status = stored_step(asks.filter(later))
        stored = self.t.reservations.select("id", "table_id", "reservation_time", "status")
        self.status_asks = stored_step(
            asks.filter(~later).join(stored, "id", "left")
            .withColumn("reason", _status_reason(F.col("table_id").isNotNull())))
        self.taken = stored_step(self._for(self._taken_slots(), "book_reservation"))

    def _taken_slots(self) -> DataFrame:
        """Positions of booking requests near a stored reservation that is booked then."""
        asked = self.booking.filter("early is null").select(
            "pos", "table_id", F.col("reservation_time").alias("wanted"))
        changes = self.status_asks.filter("reason is null")
        touched = changes.select("id").distinct()
        steps = Window.partitionBy("id").orderBy("pos")
        booked = _union(
            changes.withColumn("until", F.lead("pos").over(steps)).filter("asked = 'booked'")
            .select("table_id", "reservation_time", F.col("pos").alias("since"), "until"),
            changes.filter("status = 'booked'").groupBy("id", "table_id", "reservation_time")
            .agg(F.min("pos").alias("until"))
            .select("table_id", "reservation_time", F.lit(0).cast("long").alias("since"), "until"))
        now = (F.col("since") < F.col("pos")) & (F.col("pos") < F.coalesce("until", F.lit(NEVER)))
        near = band_pairs(asked, booked, "table_id", "wanted", "reservation_time", WINDOW_SECONDS)
        always = (self.t.reservations.filter("status = 'booked'").join(touched, "id", "left_anti")
                  .select("table_id", "reservation_time"))
        return _union(near.filter(now).select("pos"), has_neighbour(
            asked, always, "table_id", "wanted", "reservation_time", WINDOW_SECONDS).select("pos")
        ).distinct().withColumn("taken", F.lit(True))

    # Tables
    def _seating(self) -> None:
        """Table status requests, and what touches tables whatever the open outcomes are."""
        tables = self.t.restaurant_tables.select(F.col("id").alias("table_id"), "status")
        asks = self._of("set_table_status").select(
            "seq", "pos", "issued_at", "kind", F.col("target_id").alias("table_id"),
            self._asked("status").alias("asked")).join(tables, "table_id", "left")
        valid = F.coalesce(F.col("asked").isin(*S.TABLE_STATUSES), F.lit(False))
        self.table_asks = stored_step(asks.withColumn("early", F.when(~valid, "invalid_status").when(
            F.col("status").isNull(), "table_not_found")).drop("status"))
        self.closing = self.table_asks.filter("early is null and asked = 'maintenance'")
        refresh = F.lit("refresh").alias("touch")
        self.touches = stored_step(_union(
            self.order_asks.filter("reason is null").select("table_id", "pos", refresh),
            self.status_asks.filter("reason is null").select("table_id", "pos", refresh),
            self.table_asks.filter("early is null and asked <> 'maintenance'")
            .select("table_id", "pos", refresh)))
        found = _union(self.placing.filter("early is null").select("pos", "kind", "table_id", "item_reason"),
                       self.booking.filter("early is null").select(
                           "pos", "kind", "table_id", "reservation_time", "over"),
                       self.closing.select("pos", "kind", "table_id"))
        found = stored_step(found.join(tables, "table_id").join(self.stored_until, "table_id", "left")
                            .join(self.taken, "pos", "left").withColumn("possible", _possible()))
        self.open = stored_step(found.join(_rivals(found), "pos", "left"))

    # Rounds
    def _settle(self) -> None:
        possible = stored_step(self.open.filter("possible"))
        # Any start leads to the same outcomes. Most tables get one new order at most.
        free = F.when((F.col("kind") == "place_order")
                      & ~F.coalesce(F.col("busy_until") > F.col("pos"), F.lit(False)), F.col("pos"))
        first = F.min(free).over(Window.partitionBy("table_id"))
        won = self._numbered(possible.withColumn("first", first).filter(
            "kind <> 'place_order' or pos = first"))
        size = won.count()
        while True:
            self._later_changes(won)
            new = self._numbered(self._judge(won, possible).filter("reason is null"))
            was = won.select("pos", F.lit(True).alias("was"))
            count, kept = new.join(was, "pos", "left").agg(F.count(F.lit(1)), F.count("was")).first()
            if count == kept == size:
                break
            won, size = new, count
        self.won, self.judged = won, stored_step(self._judge(won, self.open))

    def _numbered(self, accepted: DataFrame) -> DataFrame:
        """Accepted requests with the `id` of the order or reservation that they create."""
        top = (F.when(F.col("kind") == "place_order", self.top_order)
               .when(F.col("kind") == "book_reservation", self.top_reservation))
        ranked = rank_positions(accepted.select("pos", "kind", "table_id"), "pos", "rank", "kind")
        return stored_step(ranked.withColumn("id", (top + F.col("rank")).cast("long")).drop("rank"))

    def _later_changes(self, won: DataFrame) -> None:
        """Judges the requests on orders and reservations that this batch creates."""
        orders = won.filter("kind = 'place_order'").select(
            F.col("id").alias("order_id"), "table_id", F.col("pos").alias("born"),
            F.lit("pending").alias("status"), F.lit(None).cast("boolean").alias("has_payment"))
        orders = (orders.join(self.later_asks.select("order_id").distinct(), "order_id", "left_semi")
                  .join(self.placing.select(F.col("pos").alias("born"), "total"), "born"))
        self.later_order_asks = stored_step(judge_order_changes(self.later_asks, orders))
        bookings = won.filter("kind = 'book_reservation'").select(
            "id", "table_id", F.col("pos").alias("born"))
        known = F.coalesce(F.col("born") < F.col("pos"), F.lit(False))
        self.later_status_asks = self.later_status.join(bookings, "id", "left").withColumn(
            "reason", _status_reason(known))

    def _judge(self, won: DataFrame, asked: DataFrame) -> DataFrame:
        """The `reason` of each open request in `asked`, if those in `won` are the accepted ones."""
        ends = self.later_order_asks.filter(F.col("new_status").isin("paid", "cancelled")).select(
            F.col("order_id").alias("id"), F.col("pos").alias("ended"))
        placed = won.filter("kind = 'place_order'").join(ends, "id", "left").select(
            "table_id", "pos", F.coalesce("ended", F.lit(NEVER)).alias("new_until"))
        refresh = F.lit("refresh").alias("touch")
        events = _union(
            self.touches, placed,
            won.select("table_id", "pos", F.when(F.col("kind") == "set_table_status", "maintenance")
                       .otherwise("refresh").alias("touch")),
            self.later_order_asks.filter("reason is null").select("table_id", "pos", refresh),
            self.later_status_asks.filter("reason is null").select("table_id", "pos", refresh))
        j = latest_before(asked, events, "table_id", "pos", "touch", "new_until")
        busy = F.coalesce((F.col("busy_until") > F.col("pos")) | (F.col("new_until") > F.col("pos")),
                          F.lit(False))
        # A stored status counts until something touches the table, even if it is stale.
        closed = F.coalesce(F.col("touch"), F.col("status")) == "maintenance"
        full = F.when(F.col("touch").isNull(), F.col("status") == "occupied").otherwise(busy)
        kind = F.col("kind")
        j = j.withColumn("reason", F.when(
            kind == "place_order", F.when(closed | full, "table_unavailable").otherwise(F.col("item_reason")))
            .when(kind == "set_table_status", F.when(busy, "active_order"))
            .otherwise(F.when(closed, "table_maintenance").when(F.col("over"), "over_capacity")
                       .when(F.col("taken"), "slot_conflict")))
        j = stored_step(j.select("pos", "kind", "table_id", "reservation_time", "cluster", "reason"))
        slots = (j.filter("cluster is not null and reason is null")
                 .join(self._pauses(), "pos", "left"))
        kept = kept_with_pauses(slots, "table_id", "reservation_time", "pos", "pauses", "cluster")
        lost = F.col("reason").isNull() & F.col("cluster").isNotNull() & F.col("kept").isNull()
        return j.join(kept, "pos", "left").select(
            "pos", "kind", "table_id", F.when(lost, "slot_conflict").otherwise(F.col("reason")).alias("reason"))

    def _pauses(self) -> DataFrame:
        """When the new bookings were not booked, by the position of their request."""
        changes = self.later_status_asks.filter("reason is null")
        until = F.lead("pos").over(Window.partitionBy("id").orderBy("pos"))
        return (changes.withColumn("until", F.coalesce(until, F.lit(NEVER))).filter("asked <> 'booked'")
                .groupBy(F.col("born").alias("pos"))
                .agg(F.collect_list(F.struct(F.col("pos").alias("since"), "until")).cast(PAUSES)
                     .alias("pauses")))

    @property
    def outcomes(self) -> DataFrame:
        """`seq, kind, accepted, reason` of every request."""
        late = self.judged.select("pos", F.col("reason").alias("late"))
        settled = _union(*[
            df.join(late, "pos", "left").select("seq", "kind", F.coalesce("early", "late").alias("reason"))
            for df in (self.placing, self.booking, self.table_asks)])
        direct = [df.select("seq", "kind", "reason") for df in (
            self.menu_outcomes, self.order_asks, self.later_order_asks, self.status_asks,
            self.later_status_asks)]
        unknown = self._of("unknown").select("seq", "kind", F.lit("unknown_request").alias("reason"))
        return _union(settled, *direct, unknown).select(
            "seq", "kind", F.col("reason").isNull().alias("accepted"), "reason")

    @property
    def tables(self) -> Tables:
        """The tables after the batch, built from its accepted requests."""
        t = self.t
        stamps = [F.col("issued_at").alias("created_at"), F.col("issued_at").alias("updated_at")]
        after = t.append(menu_items=self.new_items.select(
            "id", "name", "price", "category_id", "available", *stamps))
        switches = self.switched.filter("reason is null")
        if switches.take(1):
            after = update_rows(after, "menu_items", switches.select(
                "id", "seq", "issued_at", F.col("wanted").alias("available")))

        ids = self.won.select("pos", "id")
        placed = stored_step(self._for(self.placing.join(ids, "pos"), "place_order"))
        booked = stored_step(self._for(self.booking.join(ids, "pos"), "book_reservation"))
        guests = ["seq", "issued_at", "name", "phone", "email"]
        resolved, new_guests = resolve_contacts(t, stored_step(_union(
            placed.filter("not anonymous").select(guests), booked.select(guests))))
        guest = stored_step(resolved.select("seq", F.col("resolved_id").alias("customer_id")))
        new_orders = placed.join(guest, "seq", "left").select(
            "id", "customer_id", "table_id", F.lit("pending").alias("status"), "notes", *stamps)
        new_reservations = booked.join(guest, "seq", "left").select(
            "id", "customer_id", "table_id", "reservation_time", "guest_count",
            F.lit("booked").alias("status"), "notes", *stamps)
        lines = (placed.select(F.col("id").alias("order_id"), "seq", "issued_at",
                               F.explode("cart").alias("l")).select("order_id", "seq", "issued_at", "l.*")
                 .join(self.items.select(F.col("id").alias("menu_item_id"), "price"), "menu_item_id"))
        new_lines = with_new_ids(lines, t.order_items, ["seq", "line_no"]).select(
            "id", "order_id", "menu_item_id", F.col("quantity").cast("int").alias("quantity"),
            F.col("price").alias("unit_price_at_order"), F.col("issued_at").alias("created_at"))

        changes = stored_step(_union(self.order_asks, self.later_order_asks).filter("reason is null"))
        payments = with_new_ids(changes.filter("kind = 'record_payment'"), t.payments, ["seq"]).select(
            "id", "order_id", F.col("total").cast("decimal(10,2)").alias("amount"),
            F.col("asked").alias("payment_method"), F.lit("completed").alias("payment_status"),
            F.col("issued_at").alias("paid_at"), F.col("issued_at").alias("created_at"))
        steps = _union(changes.select("seq", "issued_at", "order_id", "old_status", "new_status"),
                       placed.select("seq", "issued_at", F.col("id").alias("order_id"),
                                     F.lit("pending").alias("new_status")))
        history = with_new_ids(steps, t.order_status_history, ["seq"]).select(
            "id", "order_id", "old_status", "new_status", F.col("issued_at").alias("changed_at"))
        after = after.append(customers=new_guests, dine_orders=new_orders, order_items=new_lines,
                             payments=payments, order_status_history=history,
                             reservations=new_reservations)
        after = update_rows(after, "dine_orders", changes.select(
            F.col("order_id").alias("id"), "seq", "issued_at", F.col("new_status").alias("status")))
        moved = _union(self.status_asks, self.later_status_asks).filter("reason is null")
        after = update_rows(after, "reservations", moved.select(
            "id", "seq", "issued_at", F.col("asked").alias("status")))
        return after.replace(restaurant_tables=self._final_tables(after, changes, moved))

    def _final_tables(self, after: Tables, changes: DataFrame, moved: DataFrame) -> DataFrame:
        """Each touched table's status as its last accepted request left it.

        Nothing that a status depends on changes without touching the table, so the orders
        and reservations after the batch are those that the last request saw.
        """
        opened = self.table_asks.filter("early is null and asked <> 'maintenance'")
        touched = _union(changes.select("pos", "table_id"), moved.select("pos", "table_id"),
                         opened.select("pos", "table_id"), self.won.select("pos", "table_id"))
        closed = self.closing.select("pos", F.lit(True).alias("closed"))
        last = stored_step(
            touched.join(self.log.select("pos", "issued_at"), "pos").join(closed, "pos", "left")
            .groupBy("table_id").agg(F.max(F.struct("pos", "issued_at", "closed")).alias("l"))
            .select("table_id", F.col("l.issued_at").alias("at"), F.col("l.closed").alias("closed")))
        fresh = refresh_tables(after, last.drop("closed"))
        shut = last.filter("closed").select(F.col("table_id").alias("id"), "closed")
        return fresh.join(shut, "id", "left").select(
            "id", "table_number", "capacity", F.when(F.col("closed"), "maintenance")
            .otherwise(F.col("status")).alias("status"), "created_at", "updated_at")


def _possible() -> Column:
    """Whether some outcome of the other open requests would let an open request be accepted."""
    busy = F.coalesce(F.col("busy_until") > F.col("pos"), F.lit(False))
    return (F.when(F.col("kind") == "place_order", F.col("item_reason").isNull()
                   & ~(busy & F.col("status").isin("occupied", "maintenance")))
            .when(F.col("kind") == "set_table_status", ~busy)
            .otherwise(~F.coalesce("over", F.lit(False)) & F.col("taken").isNull()))


def _rivals(found: DataFrame) -> DataFrame:
    """`pos, cluster` of the bookings that could take a slot from each other."""
    slots = found.filter("possible and kind = 'book_reservation'").select(
        "pos", "table_id", "reservation_time")
    others = F.count(F.lit(1)).over(Window.partitionBy("table_id", "_cluster"))
    return (clusters(slots, "table_id", "reservation_time", "pos").withColumn("others", others)
            .filter("others > 1").select("pos", F.col("_cluster").alias("cluster")))


def _status_reason(known: Column) -> Column:
    valid = F.coalesce(F.col("asked").isin(*S.RESERVATION_STATUSES), F.lit(False))
    return F.when(~valid, "invalid_status").when(~known, "reservation_not_found")


def judge_order_changes(asks: DataFrame, orders: DataFrame) -> DataFrame:
    """Status updates, cancellations and payments of some orders, judged in arrival order.

    `asks` has `pos, kind, order_id, asked` (the status or payment method), `orders` has
    `order_id, table_id, born, status, total, has_payment`. Adds the order's columns,
    `reason`, `old_status` and `new_status`. In each step, every order takes the earliest
    later request that its status allows. All steps see an order's requests together, so that
    these are shuffled once.
    """
    j = asks.join(orders, "order_id", "left")
    found = F.coalesce(F.col("born") < F.col("pos"), F.lit(False))
    total = F.coalesce("total", F.lit(0).cast(TOTAL))
    payable = (total > 0) & (total <= F.lit(S.MAX_MONEY).cast("decimal(12,2)"))
    method_ok = F.coalesce(F.col("asked").isin(*S.PAYMENT_METHODS), F.lit(False))
    kind = F.col("kind")
    goal = (F.when(kind == "advance_order", F.col("asked")).when(kind == "cancel_order", "cancelled")
            .when(method_ok & payable & F.col("has_payment").isNull(), "paid"))
    j = j.withColumns({"found": found, "total": total, "goal": goal})
    now = F.col("now")
    allowed = (F.when(kind == "advance_order", transition_allowed(now, F.col("goal")))
               .when(kind == "cancel_order", now.isin(*S.ACTIVE_ORDER_STATUSES))
               .otherwise(now == "served"))
    move = F.struct("pos", now.alias("old"), F.col("goal").alias("new"), "kind")
    # Requests that found no order can't move one; each stands alone.
    together = Window.partitionBy("order_id", F.when(~F.col("found"), F.col("pos")))
    j = j.withColumns({"now": F.col("status"), "last": F.col("born")})
    steps = [f"step_{i}" for i in range(FORWARD_STEPS)]
    for n in steps:
        able = F.col("found") & F.col("goal").isNotNull() & (F.col("pos") > F.col("last")) & allowed
        j = j.withColumn(n, F.min(F.when(able, move)).over(together)).withColumns({
            "now": F.coalesce(F.col(n)["new"], "now"), "last": F.coalesce(F.col(n)["pos"], "last")})
    j = j.withColumn("steps", F.array_compact(F.array(*steps))).drop("now", "last", *steps)
    before = F.filter("steps", lambda s: s["pos"] < F.col("pos"))
    accepted = F.exists("steps", lambda s: s["pos"] == F.col("pos"))
    paid = F.col("has_payment").isNotNull() | F.exists(before, lambda s: s["kind"] == "record_payment")
    old = F.coalesce(F.try_element_at(before, F.lit(-1))["new"], F.col("status"))
    status_ok = F.coalesce(F.col("asked").isin(*S.ORDER_STATUSES), F.lit(False))
    reason = (F.when((kind == "advance_order") & ~status_ok, "invalid_status")
              .when((kind == "record_payment") & ~method_ok, "invalid_method")
              .when(~F.col("found"), "order_not_found").when(accepted, F.lit(None))
              .when(kind == "advance_order", "invalid_transition")
              .when(kind == "cancel_order", "order_not_active")
              .when(paid, "already_paid").when(old != "served", "not_served")
              .otherwise("constraint_violation"))
    return (j.withColumn("reason", reason).withColumn("old_status", F.when(F.col("found"), old))
            .withColumn("new_status", F.when(F.col("reason").isNull(), F.col("goal")))
            .drop("found", "goal", "steps", "status", "born", "has_payment"))


def replay_request_log(t: Tables, target: str, batches: int = 1) -> DataFrame:
    """Apply the whole log in `batches` consecutive parts and return the outcomes.

    The outcomes (`seq, kind, accepted, reason`, one row per request) and the tables are
    stored as a new version of `target` for each part. The result is the same for any
    number of parts; more of them need less room for each.
    """
    log = t.api_requests.dropDuplicates(["seq"])
    cuts = log.approxQuantile("seq", [i / batches for i in range(1, batches)], 0.0) if batches > 1 else []
    outcomes = []
    for since, until in zip([None, *cuts], [*cuts, None]):
        part = log
        if since is not None:
            part = part.filter(F.col("seq") > int(since))
        if until is not None:
            part = part.filter(F.col("seq") <= int(until))
        done = Replay(t, part)
        after = done.tables
        folder = write_changes(t, after, target, others={"outcomes": done.outcomes})
        outcomes.append(t.spark.read.parquet(f"{folder}/outcomes.parquet"))
        t = stored_tables(t, target)
    return _union(*outcomes)


def stored_tables(t: Tables, target: str) -> Tables:
    """The tables that `target` holds now, and those of `t` that it lacks."""
    stored = read_written(t.spark, target)
    own = {n: t.get(n) for n in S.ALL_TABLES if n not in stored.folders}
    return Tables(t.spark, frames=own, folders=stored.folders)
