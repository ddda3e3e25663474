"""Order commands: placing orders, status updates, cancellations and payments.

Each command kind is applied as if its requests ran one at a time in `seq`
order, but without a per-request loop:

* Order status only moves forward (pending -> preparing -> served -> paid, or to
  cancelled), so an order accepts at most three status updates. Updates are
  settled in three rounds; each round accepts, per order, the earliest later
  request whose change is allowed from the current status (`min` per order).
* A cancellation or a payment is accepted at most once per order: the earliest
  request that passes the other rules wins and blocks the later ones.
* A new order is accepted when it is the earliest fully valid request for its
  table; later ones for that table find it occupied.

Every aggregate is keyed by order or table and partially aggregated per task,
so the shared bar counter does not land unreduced on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tavola import schema as S
from tavola.functions.json_fields import is_object, json_string
from tavola.functions.text import clean_text
from tavola.operators.orders import order_totals
from tavola.operators.validation import order_checks, transition_allowed
from tavola.plans.common import Change, with_new_ids
from tavola.plans.customers import resolve_contacts
from tavola.plans.rows import status_history
from tavola.plans.seating_changes import last_touch, refresh_tables, set_statuses
from tavola.sources.requests import commands, contact_columns
from tavola.sources.storage import stored_step
from tavola.sources.tables import Tables

TOTAL = "decimal(20,2)"
ROUNDS = 3  # longest forward path of the status graph


def _status_requests(t: Tables, kind: str) -> DataFrame:
    reqs = commands(t, kind)
    v = F.col("v")
    orders = t.dine_orders.select(F.col("id").alias("order_id"),
                                  F.col("status").alias("stored_status"),
                                  "table_id", F.lit(True).alias("found"))
    return (reqs.select("seq", "issued_at", F.col("target_id").alias("order_id"), "v",
                        F.when(is_object(v), json_string(v, "$.status")).alias("asked"))
            .join(orders, "order_id", "left"))


def apply_status_changes(t: Tables, changes: DataFrame) -> Tables:
    """Write accepted status changes (`seq, issued_at, order_id, table_id, old_status,
    new_status`): final order status, history rows and the touched tables' refresh.

    The changes feed three tables, so they are materialised once.
    """
    changes = stored_step(changes)
    last = (changes.groupBy("order_id")
            .agg(F.max(F.struct("seq", "new_status", "issued_at")).alias("l"))
            .select(F.col("order_id").alias("id"), F.col("l.new_status").alias("new_status"),
                    F.col("l.issued_at").alias("new_updated_at")))
    orders = (t.dine_orders.join(last, "id", "left")
              .select("id", "customer_id", "table_id",
                      F.coalesce("new_status", "status").alias("status"), "notes", "created_at",
                      F.coalesce("new_updated_at", "updated_at").alias("updated_at")))
    after = status_history(t.replace(dine_orders=orders), changes)
    return after.replace(restaurant_tables=refresh_tables(after, last_touch(changes)))


def advance_orders(t: Tables) -> Change:
    """Apply status updates in arrival order, allowing only the permitted transitions."""
    # Requests and the per-order state feed every round; materialising them keeps
    # each round's plan flat instead of re-deriving all earlier rounds.
    reqs = stored_step(_status_requests(t, "advance_order").drop("v"))
    valid = reqs.filter(F.col("asked").isin(*S.ORDER_STATUSES) & F.col("found").isNotNull())
    state = (valid.select("order_id", "stored_status").distinct()
             .select("order_id", F.col("stored_status").alias("cur"),
                     F.lit(None).cast("bigint").alias("last_seq"),
                     F.array().cast("array<struct<seq:bigint,old:string,new:string>>")
                     .alias("steps")))
    for _ in range(ROUNDS):
        nxt = (valid.select("order_id", "seq", "asked").join(state, "order_id")
               .filter((F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
                       & transition_allowed(F.col("cur"), F.col("asked")))
               .groupBy("order_id").agg(F.min(F.struct("seq", "asked")).alias("n")))
        state = (state.join(nxt, "order_id", "left")
                 .select("order_id",
                         F.coalesce(F.col("n.asked"), F.col("cur")).alias("cur"),
                         F.coalesce(F.col("n.seq"), F.col("last_seq")).alias("last_seq"),
                         F.when(F.col("n").isNotNull(), F.concat(
                             "steps", F.array(F.struct(F.col("n.seq").alias("seq"),
                                                       F.col("cur").alias("old"),
                                                       F.col("n.asked").alias("new")))))
                         .otherwise(F.col("steps")).alias("steps")))
        state = stored_step(state)
    j = reqs.join(state.select("order_id", "steps"), "order_id", "left")
    mine = F.filter("steps", lambda s: s["seq"] == F.col("seq"))
    before = F.filter("steps", lambda s: s["seq"] < F.col("seq"))
    current = F.coalesce(F.try_element_at(before, F.lit(-1))["new"], F.col("stored_status"))
    accepted = F.coalesce(F.size(mine) > 0, F.lit(False))
    reason = (F.when(~F.coalesce(F.col("asked").isin(*S.ORDER_STATUSES), F.lit(False)),
                     "invalid_status")
              .when(F.col("found").isNull(), "order_not_found")
              .when(~accepted, "invalid_transition"))
    out = (j.withColumn("accepted", accepted).withColumn("reason", reason)
           .withColumn("old_status", F.when(F.col("found").isNotNull(), current)))
    outcomes = out.select("seq", "order_id", "accepted", "reason", "old_status",
                          F.when(F.col("accepted"), F.col("asked")).alias("new_status"))
    changes = out.filter("accepted").select("seq", "issued_at", "order_id", "table_id",
                                            "old_status", F.col("asked").alias("new_status"))
    return Change(lambda: apply_status_changes(t, changes), outcomes)


def cancel_orders(t: Tables) -> Change:
    """Cancel active orders (served included) in arrival order; the first request wins."""
    reqs = _status_requests(t, "cancel_order")
    active = F.col("stored_status").isin(*S.ACTIVE_ORDER_STATUSES)
    first = (reqs.filter(F.col("found").isNotNull() & active).groupBy("order_id")
             .agg(F.min("seq").alias("won")))
    j = reqs.join(first, "order_id", "left")
    accepted = F.coalesce(F.col("seq") == F.col("won"), F.lit(False))
    old = (F.when(F.col("found").isNull(), F.lit(None))
           .when(F.col("won").isNotNull() & (F.col("seq") > F.col("won")), F.lit("cancelled"))
           .otherwise(F.col("stored_status")))
    reason = (F.when(F.col("found").isNull(), "order_not_found")
              .when(~accepted, "order_not_active"))
    out = (j.withColumn("accepted", accepted).withColumn("reason", reason)
           .withColumn("old_status", old))
    outcomes = out.select("seq", "order_id", "accepted", "reason", "old_status")
    changes = out.filter("accepted").select("seq", "issued_at", "order_id", "table_id",
                                            "old_status", F.lit("cancelled").alias("new_status"))
    return Change(lambda: apply_status_changes(t, changes), outcomes)


def record_payments(t: Tables) -> Change:
    """One completed payment of the full total per served order, which becomes paid."""
    reqs = commands(t, "record_payment")
    v = F.col("v")
    orders = t.dine_orders.select(F.col("id").alias("order_id"), F.col("status").alias("stored_status"),
                                  "table_id", F.lit(True).alias("found"))
    paid_before = t.payments.select("order_id").distinct().withColumn("has_payment", F.lit(True))
    totals = order_totals(t).select("order_id", "total")
    j = (reqs.select("seq", "issued_at", F.col("target_id").alias("order_id"),
                     F.when(is_object(v), json_string(v, "$.payment_method")).alias("method"))
         .join(orders, "order_id", "left").join(paid_before, "order_id", "left")
         .join(totals, "order_id", "left")
         .withColumn("total", F.coalesce("total", F.lit(0).cast(TOTAL))))
    base = (F.when(~F.coalesce(F.col("method").isin(*S.PAYMENT_METHODS), F.lit(False)),
                   "invalid_method")
            .when(F.col("found").isNull(), "order_not_found")
            .when(F.col("has_payment").isNotNull(), "already_paid")
            .when(F.col("stored_status") != "served", "not_served")
            .when((F.col("total") <= 0)
                  | (F.col("total") > F.lit(S.MAX_MONEY).cast("decimal(12,2)")),
                  "constraint_violation"))
    j = j.withColumn("base", base)
    first = j.filter(F.col("base").isNull()).groupBy("order_id").agg(F.min("seq").alias("won"))
    j = j.join(first, "order_id", "left")
    after_win = F.col("won").isNotNull() & (F.col("seq") > F.col("won"))
    reason = F.when(F.col("base").isin("invalid_method", "order_not_found"), F.col("base")) \
        .when(after_win, "already_paid").otherwise(F.col("base"))
    out = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = out.select("seq", "order_id", "accepted", "reason",
                          F.when(F.col("accepted"), F.col("total").cast("decimal(10,2)"))
                          .alias("amount"),
                          F.when(F.col("accepted"), F.col("method")).alias("payment_method"))
    won = out.filter("accepted")
    payments = with_new_ids(won, t.payments, ["seq"]).select(
        "id", "order_id", F.col("total").cast("decimal(10,2)").alias("amount"),
        F.col("method").alias("payment_method"), F.lit("completed").alias("payment_status"),
        F.col("issued_at").alias("paid_at"), F.col("issued_at").alias("created_at"))
    changes = won.select("seq", "issued_at", "order_id", "table_id",
                         F.lit("served").alias("old_status"), F.lit("paid").alias("new_status"))
    return Change(lambda: apply_status_changes(
        t.append(payments=payments), changes), outcomes)


ITEM_RULES = ("table_unavailable", "unknown_item", "item_unavailable")


def place_orders(t: Tables) -> Change:
    """Create pending orders with their lines; one accepted order per table per batch."""
    # The checked requests are reused by every output below; materialising them
    # keeps the plans small and parses each body once.
    checked = stored_step(order_checks(t))
    first = (checked.filter(F.col("reason").isNull()).groupBy("table_id")
             .agg(F.min("seq").alias("won")))
    j = checked.join(first, "table_id", "left")
    taken = F.col("won").isNotNull() & (F.col("seq") > F.col("won"))
    reason = (F.when((F.col("reason").isNull() | F.col("reason").isin(*ITEM_RULES)) & taken,
                     "table_unavailable").otherwise(F.col("reason")))
    out = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = out.select("seq", "accepted", "reason", "table_id",
                          F.when(F.col("accepted"), F.col("line_count")).alias("line_count"),
                          F.when(F.col("accepted"), F.col("total")).alias("total"))
    won = out.filter("accepted").select("seq", "issued_at", "table_id", "cart", "v",
                                        *contact_columns(F.col("v")))

    def tables() -> Tables:
        # The accepted requests feed ids, guests, lines and history; derive them once.
        accepted = stored_step(won)
        # Guests: resolved for accepted requests only; anonymous ones get none.
        contacts = accepted.filter(~F.col("anonymous")).select("seq", "issued_at", "name", "phone",
                                                          "email")
        resolved, new_customers = resolve_contacts(t, contacts)
        # The new orders feed the orders, their lines and their history rows.
        new_orders = stored_step(
            with_new_ids(accepted, t.dine_orders, ["seq"])
            .join(resolved.select("seq", F.col("resolved_id").alias("customer_id")), "seq", "left"))
        orders = new_orders.select(
            "id", "customer_id", "table_id", F.lit("pending").alias("status"),
            F.when(is_object(F.col("v")), _notes(F.col("v"))).alias("notes"),
            F.col("issued_at").alias("created_at"), F.col("issued_at").alias("updated_at"))
        prices = t.menu_items.select(F.col("id").alias("menu_item_id"), "price")
        lines = (new_orders.select(F.col("id").alias("order_id"), "seq", "issued_at",
                                   F.explode("cart").alias("l"))
                 .select("order_id", "seq", "issued_at", "l.menu_item_id", "l.quantity", "l.line_no")
                 .join(prices, "menu_item_id"))
        lines = with_new_ids(lines, t.order_items, ["seq", "line_no"]).select(
            "id", "order_id", "menu_item_id", F.col("quantity").cast("int").alias("quantity"),
            F.col("price").alias("unit_price_at_order"), F.col("issued_at").alias("created_at"))
        history = _history(new_orders, t)
        occupied = (accepted.groupBy("table_id").agg(F.max(F.struct("seq", "issued_at")).alias("l"))
                    .select(F.col("table_id").alias("id"), F.lit("occupied").alias("new_status"),
                            F.col("l.issued_at").alias("new_updated_at")))
        after = t.append(customers=new_customers, dine_orders=orders, order_items=lines,
                         order_status_history=history)
        after = after.replace(restaurant_tables=set_statuses(after, occupied))
        return after

    return Change(tables, outcomes)


def _notes(v: Column) -> Column:
    """Notes as sent, null when absent, not a string or blank."""
    raw = json_string(v, "$.notes")
    return F.when(clean_text(raw).isNotNull(), raw)


def _history(new_orders: DataFrame, t: Tables) -> DataFrame:
    rows = new_orders.select(F.col("id").alias("order_id"), "seq", "issued_at")
    return with_new_ids(rows, t.order_status_history, ["seq"]).select(
        "id", "order_id", F.lit(None).cast("string").alias("old_status"),
        F.lit("pending").alias("new_status"), F.col("issued_at").alias("changed_at"))
