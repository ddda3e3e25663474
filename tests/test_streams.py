import os
import tempfile
from datetime import timedelta

from conftest import STAMP, make_tables, ts
from tavola.operators import reports
from tavola.streaming import jobs as streams


def _write_parts(spark, rows, schema, folder, parts):
    for i, chunk in enumerate(parts):
        spark.createDataFrame([rows[j] for j in chunk], schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i}"))


def test_order_status_stream_handles_late_and_repeated_rows(spark):
    base = ts("2026-01-01T10:00:00")
    log = [(1, 1, None, "pending", base), (2, 1, "pending", "preparing", base + timedelta(minutes=5)),
           (3, 2, None, "pending", base),
           (4, 1, "preparing", "served", base + timedelta(minutes=9)),
           # arrives after a later row of its order, with an earlier time
           (5, 1, "pending", "cancelled", base + timedelta(minutes=1)),
           (3, 2, None, "pending", base)]  # an exact repeat
    schema = "id long, order_id long, old_status string, new_status string, changed_at timestamp"
    work = tempfile.mkdtemp(prefix="status-stream-")
    src = os.path.join(work, "log")
    os.makedirs(src)
    _write_parts(spark, log, schema, os.path.join(src, "a"), [[0, 1, 2]])
    first = {r.status: r.order_count for r in streams.order_status_stream(
        spark, f"{src}/*/*", os.path.join(work, "state")).collect()}
    assert first == {"preparing": 1, "pending": 1}
    _write_parts(spark, log, schema, os.path.join(src, "b"), [[3], [4, 5]])
    # restart on the same state: only the new files are read, nothing is counted twice
    second = {r.status: r.order_count for r in streams.order_status_stream(
        spark, f"{src}/*/*", os.path.join(work, "state"), files_per_batch=1).collect()}
    assert second == {"served": 1, "pending": 1}


def test_live_dashboard_equals_batch_counters_after_restart(spark):
    orders = [(i, None, 1, s, None, STAMP, STAMP)
              for i, s in enumerate(["pending", "served", "paid", "preparing", "served"], 1)]
    bookings = [(i, 1, 1, STAMP, 2, s, None, STAMP, STAMP)
                for i, s in enumerate(["booked", "completed", "booked"], 1)]
    tables = [(1, 1, 4, "occupied", STAMP, STAMP), (2, 2, 4, "available", STAMP, STAMP)]
    t = make_tables(spark, dine_orders=orders, reservations=bookings, restaurant_tables=tables)
    changes = ([("order", r[0], None, r[3]) for r in orders]
               + [("reservation", r[0], None, r[5]) for r in bookings]
               + [("table", r[0], None, r[3]) for r in tables]
               + [("order", 1, "pending", "preparing"), ("table", 1, "occupied", "available")])
    work = tempfile.mkdtemp(prefix="dash-")
    src = os.path.join(work, "changes")
    n = len(changes)
    _write_parts(spark, changes, streams.CHANGE_SCHEMA, src, [range(0, 6), range(6, n - 2)])
    streams.live_dashboard(spark, f"{src}/*", os.path.join(work, "state"), files_per_batch=1)
    _write_parts(spark, changes, streams.CHANGE_SCHEMA, os.path.join(work, "more"),
                 [range(n - 2, n)])
    os.rename(os.path.join(work, "more", "part-0"), os.path.join(src, "part-9"))
    got = streams.live_dashboard(spark, f"{src}/*", os.path.join(work, "state")).first()
    after = t.replace(restaurant_tables=spark.createDataFrame(
        [(1, 1, 4, "available", STAMP, STAMP), (2, 2, 4, "available", STAMP, STAMP)],
        t.restaurant_tables.schema))
    want = reports.dashboard_metrics(after).first()
    assert got.asDict() == want.asDict()
    assert got.active_orders == 4 and got.occupied_tables == 0


def test_command_stream_applies_each_request_once_across_restarts(spark):
    from decimal import Decimal
    import json
    from conftest import request
    from tavola.sources.io import read_written

    work = tempfile.mkdtemp(prefix="cmd-stream-")
    snap = os.path.join(work, "snapshot")
    t = make_tables(spark, categories=[(1, "Drinks", STAMP)],
                    menu_items=[(1, "Coffee", Decimal("2.50"), 1, True, STAMP, STAMP)],
                    restaurant_tables=[(1, 1, 4, "available", STAMP, STAMP)])
    from tavola import schema as S
    for n in S.ALL_TABLES:
        t.get(n).write.parquet(os.path.join(snap, f"{n}.parquet"))
    order = json.dumps({"table_id": 1, "items": [{"menu_item_id": 1, "quantity": 2}]})
    log = [request(1, "POST", "/orders", order),
           request(2, "PUT", "/orders/1", json.dumps({"status": "preparing"})),
           request(3, "PUT", "/orders/1", json.dumps({"status": "served"})),
           request(2, "PUT", "/orders/1", json.dumps({"status": "preparing"})),  # a copy
           request(4, "POST", "/orders/1/payment", json.dumps({"payment_method": "upi"}))]
    src = os.path.join(work, "log")
    schema = S.SCHEMAS["api_requests"]
    _write_parts(spark, log, schema, src, [[0, 1]])
    from tavola.streaming.jobs import apply_command_stream
    state = os.path.join(work, "state")
    apply_command_stream(spark, f"{src}/*", snap, state)
    _write_parts(spark, log, schema, os.path.join(work, "more"), [[2, 3], [4]])
    for i in range(2):
        os.rename(os.path.join(work, "more", f"part-{i}"), os.path.join(src, f"part-{i + 5}"))
    out = apply_command_stream(spark, f"{src}/*", snap, state, files_per_batch=1).collect()
    assert sorted(r.seq for r in out) == [1, 2, 3, 4]
    assert all(r.accepted for r in out)
    tables = read_written(spark, os.path.join(state, "tables"))
    assert tables.dine_orders.first().status == "paid"
    assert tables.payments.first().amount == Decimal("5.00")
    assert tables.order_status_history.count() == 4


def test_order_status_stream_matches_latest_rows_of_a_snapshot(spark, data_dir):
    import pandas as pd
    path = os.path.join(data_dir, "sf0.01")
    got = {r.status: r.order_count for r in streams.order_status_stream(
        spark, f"{path}/order_status_history.parquet*",
        tempfile.mkdtemp(prefix="status-full-")).collect()}
    log = pd.read_parquet(f"{path}/order_status_history.parquet").drop_duplicates()
    latest = log.sort_values(["order_id", "changed_at", "id"]).groupby("order_id").tail(1)
    assert got == latest.new_status.value_counts().to_dict()
