import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import make_tables, ts
from tavola.operators import reports
from tavola.sources.tables import load_tables


def test_daily_revenue_follows_the_time_zone(spark):
    pays = [(1, 1, Decimal("10.00"), "cash", "completed", ts("2026-01-02T03:00:00"),
             ts("2026-01-02T03:00:00")),
            (2, 2, Decimal("5.00"), "card", "refunded", ts("2026-01-02T04:00:00"),
             ts("2026-01-02T04:00:00"))]
    t = make_tables(spark, payments=pays)
    utc = [(str(r.date), r.daily_revenue) for r in reports.daily_revenue(t).collect()]
    ny = [(str(r.date), r.daily_revenue)
          for r in reports.daily_revenue(t, "America/New_York").collect()]
    assert utc == [("2026-01-02", Decimal("10.00"))]
    assert ny == [("2026-01-01", Decimal("10.00"))]


def test_approximate_reports_stay_in_their_bounds(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    exact = {r.date: r.n for r in t.dine_orders.filter("customer_id IS NOT NULL")
             .groupBy(F.to_date("created_at").alias("date"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in reports.approx_daily_guests(t).collect():
        assert abs(r.distinct_guests - exact.get(r.date, 0)) <= 0.05 * exact.get(r.date, 0)
    totals = {r.menu_item_id: r.q for r in t.order_items.groupBy("menu_item_id")
              .agg(F.sum("quantity").alias("q")).collect()}
    grand = sum(totals.values())
    got = {r.menu_item_id: r.approx_total for r in reports.approx_item_popularity(t).collect()}
    for item, q in totals.items():
        if q >= 0.001 * grand:
            assert item in got and abs(got[item] - q) <= 0.01 * q
        if q < 0.0005 * grand:
            assert item not in got
