"""Menu results, demand forecasts and the busiest moments."""

import os
from datetime import date, timedelta
from decimal import Decimal

from conftest import STAMP, make_tables, ts
from pyspark.sql import functions as F
from tavola.operators import demand, occupancy
from tavola.sources.tables import load_tables


def test_ranks_shares_and_changes(spark):
    items = {1: 7, 2: 7, 3: 7, 4: 8}
    line = lambda i, order, item, n, price: (i, order, item, n, Decimal(price), STAMP)
    paid = lambda i, order, at, status="completed": (i, order, Decimal(1), "cash", status, ts(at), STAMP)
    t = make_tables(
        spark, menu_items=[(i, f"item {i}", Decimal(5), c, True, STAMP, STAMP) for i, c in items.items()],
        order_items=[line(1, 1, 1, 2, "150.00"), line(2, 1, 2, 1, "300.00"), line(3, 1, 3, 1, "299.99"),
                     line(4, 1, 4, 0, "5.00"), line(5, 1, 99, 1, "2.00"), line(6, 2, 1, 1, "10.00"),
                     line(7, 3, 1, 1, "70.00"), line(8, 4, 1, 1, "9.00")],
        payments=[paid(1, 1, "2025-11-30T23:59:59"), paid(2, 1, "2025-12-01T00:00:00"),
                  paid(3, 2, "2025-12-01T00:00:00"), paid(4, 3, "2026-02-01T00:00:00"),
                  paid(5, 4, "2025-12-01T00:00:00", "refunded")])
    rows = {(r["month"].month, r["menu_item_id"]): r for r in demand.menu_performance(t).collect()}
    assert {k: (r["category_rank"], r["revenue_change"]) for k, r in rows.items()} == {
        (11, 1): (1, 300), (11, 2): (1, 300), (11, 3): (3, Decimal("299.99")), (11, 4): (1, 0),
        (11, 99): (1, 2), (12, 1): (1, -290), (2, 1): (1, 70)}
    assert rows[11, 4]["category_share"] is None and rows[11, 99]["category_share"] == 1
    assert rows[11, 99]["category_id"] is None and rows[11, 1]["quantity"] == 2


def test_busiest_moment(spark):
    at = lambda minutes: ts("2026-01-05T00:00:00") + timedelta(minutes=minutes)
    spans = {1: (50, 200), 2: (70, 80), 3: (80, 90), 4: (100, 100), 5: (119, 120)}
    t = make_tables(spark, order_status_history=[
        (10 * i + k, i, None, "paid", at(x)) for i, s in spans.items() for k, x in enumerate(s)])
    rows = sorted(occupancy.peak_hours(t).collect())
    plain = lambda minutes: at(minutes).replace(tzinfo=None)
    assert [tuple(r)[:4] for r in rows] == [
        (plain(0), 1, plain(50), 1), (plain(60), 2, plain(70), 4),
        (plain(120), 1, plain(120), 1), (plain(180), 1, plain(180), 1)]
    assert [round(60 * r["avg_orders"]) for r in rows] == [10, 81, 60, 20]


def test_forecast_beats_the_last_week_and_sees_no_later_lines(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    forecast = demand.demand_forecast(t).toPandas()
    start = demand.FORECAST_START
    assert len(forecast) == 28 * forecast["menu_item_id"].nunique() and (forecast["forecast"] >= 0).all()

    lines = t.order_items.groupBy("menu_item_id", F.to_date("created_at").alias("date")).agg(
        F.sum("quantity").alias("n")).collect()
    sold = {(r["menu_item_id"], r["date"]): r["n"] for r in lines}
    week_before = [sold.get((i, start - timedelta(days=7 - (d - start).days % 7)), 0)
                   for i, d in zip(forecast["menu_item_id"], forecast["date"])]
    error = ((forecast["forecast"] - forecast["actual"]) ** 2).sum()
    plain = ((forecast["actual"] - week_before) ** 2).sum()
    assert error <= 0.7 * plain, error / plain

    early = t.replace(order_items=t.order_items.filter(F.col("created_at") < F.lit(start)))
    columns = ["menu_item_id", "date", "forecast"]
    again = demand.demand_forecast(early).toPandas()[columns].sort_values(columns[:2])
    first = forecast[columns].sort_values(columns[:2])
    assert abs(again["forecast"].to_numpy() - first["forecast"].to_numpy()).max() < 1e-9


def test_forecast_without_lines(spark):
    assert demand.demand_forecast(make_tables(spark), date(2026, 1, 1)).count() == 0
