"""Edge cases of the interval reports."""

from datetime import date, timedelta

from conftest import STAMP, make_tables, ts
from tavola.operators import occupancy

DAY = ts("2026-01-05T00:00:00")
at = lambda minutes: DAY + timedelta(minutes=minutes)


def test_shared_time_counts_once_and_days_split_at_midnight(spark):
    spans = {1: (600, 660), 2: (630, 700), 3: (1400, 1500), 4: (700, 700), 5: (10, 20)}
    t = make_tables(
        spark, restaurant_tables=[(1, 1, 4, "available", STAMP, STAMP)],
        dine_orders=[(i, None, 9 if i == 5 else 1, "paid", None, STAMP, STAMP) for i in spans],
        order_status_history=[(10 * i + k, i, None, "paid", at(x)) for i, s in spans.items()
                              for k, x in enumerate(s)] + [(99, 77, None, "paid", at(0))])
    rows = {tuple(r) for r in occupancy.table_occupancy(t).collect()}
    assert rows == {(1, date(2026, 1, 5), 140 * 60, 3), (1, date(2026, 1, 6), 60 * 60, 1)}
    local = {tuple(r) for r in occupancy.table_occupancy(t, "Asia/Kolkata").collect()}
    assert local == {(1, date(2026, 1, 5), 100 * 60, 2), (1, date(2026, 1, 6), 100 * 60, 1)}


def test_free_windows_at_the_edges(spark):
    booked = lambda i, table, minutes, status="booked": (
        i, 1, table, at(minutes), 2, status, None, STAMP, STAMP)
    t = make_tables(
        spark, restaurant_tables=[(i, i, 4, "maintenance" if i == 4 else "available", STAMP, STAMP)
                                  for i in (1, 2, 3, 4)],
        reservations=[booked(1, 1, -30), booked(2, 1, 600), booked(3, 1, 780), booked(4, 1, 1000),
                      booked(5, 1, 1500), booked(6, 2, 600, "cancelled"), booked(7, 3, 90), booked(8, 3, 90)])
    rows = occupancy.free_booking_windows(t, DAY, at(1440)).collect()
    free = {(r["table_id"], *[round((x - DAY.replace(tzinfo=None)).total_seconds() / 60) for x in r[2:]])
            for r in rows}
    assert free == {(1, 60, 510), (1, 870, 910), (1, 1090, 1410), (2, 0, 1440), (3, 180, 1440)}


def test_median_of_even_counts_and_ties(spark):
    lengths = [0, 5, 5, 8, 30, 31]
    log = [row for i, n in enumerate(lengths) for row in (
        (2 * i, i, None, "pending", at(60)), (2 * i + 1, i, "pending", "served", at(60 + n)))]
    t = make_tables(spark, order_status_history=log + log[:3])
    assert [tuple(r) for r in occupancy.service_times(t).collect()] == [
        (date(2026, 1, 5), "pending", 6, sum(lengths) / 6, 6.5, 31.0)]
