"""Revenue, demand and table-usage reports, and the dashboard counters.

Every report aggregates before it joins, so a join never fans out over raw order
lines and the hot keys (the shared bar counter, the house coffee) are reduced by
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola import schema as S
from tavola.sources.tables import Tables

TOTAL = "decimal(20,2)"


def daily_revenue(t: Tables, tz: str = "UTC") -> DataFrame:
    """Exact revenue per calendar day (in `tz`) of completed payments, newest first."""
    paid = t.payments.filter(F.col("payment_status") == "completed")
    day = F.to_date(F.from_utc_timestamp("paid_at", tz)) if tz != "UTC" else F.to_date("paid_at")
    return (paid.groupBy(day.alias("date"))
            .agg(F.sum("amount").cast(TOTAL).alias("daily_revenue"))
            .orderBy(F.desc("date")))


DAILY_REVENUE_SQL = """
SELECT CAST(paid_at AS DATE) AS date, CAST(SUM(amount) AS DECIMAL(20,2)) AS daily_revenue
FROM payments WHERE payment_status = 'completed'
GROUP BY 1 ORDER BY 1 DESC
"""


def item_quantities(t: Tables) -> DataFrame:
    """Total ordered quantity per menu item id, every order status counted."""
    return (t.order_items.groupBy("menu_item_id")
            .agg(F.sum("quantity").cast("bigint").alias("total_ordered")))


def popular_items(t: Tables, n: int = 10) -> DataFrame:
    """The `n` items with the largest ordered quantity; ties by name, then id."""
    totals = item_quantities(t).join(
        t.menu_items.select(F.col("id").alias("menu_item_id"), "name"), "menu_item_id")
    return (totals.select("menu_item_id", "name", "total_ordered")
            .orderBy(F.desc("total_ordered"), "name", "menu_item_id").limit(n))


POPULAR_ITEMS_SQL = """
SELECT m.id AS menu_item_id, m.name, CAST(SUM(oi.quantity) AS BIGINT) AS total_ordered
FROM order_items oi JOIN menu_items m ON m.id = oi.menu_item_id
GROUP BY m.id, m.name
ORDER BY total_ordered DESC, m.name, m.id LIMIT 10
"""


def payment_mix(t: Tables) -> DataFrame:
    """Count and total of completed payments per method text, largest total first."""
    return (t.payments.filter(F.col("payment_status") == "completed")
            .groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("payments_count"),
                 F.sum("amount").cast(TOTAL).alias("total_amount"))
            .orderBy(F.desc("total_amount"), "payment_method"))


PAYMENT_MIX_SQL = """
SELECT payment_method, COUNT(*) AS payments_count, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM payments WHERE payment_status = 'completed'
GROUP BY payment_method ORDER BY total_amount DESC, payment_method
"""


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("table_id")).agg(F.count(F.lit(1)).alias(name))


def table_usage(t: Tables) -> DataFrame:
    """Orders and reservations per dining table, any status, zeros included."""
    orders = _count_by(t.dine_orders, "table_id", "total_orders")
    bookings = _count_by(t.reservations, "table_id", "total_reservations")
    tables = t.restaurant_tables.select(
        F.col("id").alias("table_id"), "table_number", "capacity", "status")
    return (tables.join(orders, "table_id", "left").join(bookings, "table_id", "left")
            .select("table_id", "table_number", "capacity", "status",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("total_reservations", F.lit(0)).cast("bigint")
                    .alias("total_reservations"))
            .orderBy("table_number", "table_id"))


TABLE_USAGE_SQL = """
SELECT t.id AS table_id, t.table_number, t.capacity, t.status,
  COALESCE(o.n, 0) AS total_orders, COALESCE(r.n, 0) AS total_reservations
FROM restaurant_tables t
LEFT JOIN (SELECT table_id, COUNT(*) n FROM dine_orders GROUP BY 1) o ON o.table_id = t.id
LEFT JOIN (SELECT table_id, COUNT(*) n FROM reservations GROUP BY 1) r ON r.table_id = t.id
ORDER BY t.table_number
"""


def report_totals(t: Tables) -> DataFrame:
    """Headline figures of the reports screen in one row."""
    spark = t.spark
    revenue = (t.payments.filter(F.col("payment_status") == "completed")
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_revenue")))
    # Every completed payment lands in exactly one day and one method, so the
    # sums of daily_revenue and of payment_mix are both the completed total.
    payments_total = revenue.select(F.col("total_revenue").alias("payments_total"))
    orders = (t.dine_orders.join(t.restaurant_tables.select(F.col("id").alias("table_id")),
                                 "table_id", "left_semi")
              .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders")))
    top = popular_items(t, 1).select(F.col("name").alias("top_item_name"),
                                     F.col("total_ordered").alias("top_item_quantity"))
    # One-row aggregates only: the cross joins below never multiply rows.
    one = spark.range(1).select(F.lit(1).alias("k"))
    out = (revenue.crossJoin(payments_total).crossJoin(orders)
           .crossJoin(one.join(top.withColumn("k", F.lit(1)), "k", "left").drop("k")))
    return out.select(
        "total_revenue", "payments_total", "total_orders",
        F.coalesce("top_item_name", F.lit("N/A")).alias("top_item_name"),
        F.coalesce("top_item_quantity", F.lit(0)).cast("bigint").alias("top_item_quantity"))


REPORT_TOTALS_SQL = """
WITH top AS (
  SELECT m.name, SUM(oi.quantity) q FROM order_items oi JOIN menu_items m ON m.id = oi.menu_item_id
  GROUP BY m.id, m.name ORDER BY q DESC, m.name, m.id LIMIT 1)
SELECT
  (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) FROM payments WHERE payment_status = 'completed') AS total_revenue,
  (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) FROM payments WHERE payment_status = 'completed') AS payments_total,
  (SELECT COUNT(*) FROM dine_orders o WHERE o.table_id IN (SELECT id FROM restaurant_tables)) AS total_orders,
  COALESCE((SELECT name FROM top), 'N/A') AS top_item_name,
  CAST(COALESCE((SELECT q FROM top), 0) AS BIGINT) AS top_item_quantity
"""


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def dashboard_metrics(t: Tables) -> DataFrame:
    """Active orders, orders awaiting payment, booked reservations, occupied tables."""
    orders = t.dine_orders.agg(
        _count_if(F.col("status").isin(*S.ACTIVE_ORDER_STATUSES)).alias("active_orders"),
        _count_if(F.col("status") == "served").alias("awaiting_payment"))
    booked = t.reservations.agg(_count_if(F.col("status") == "booked").alias("booked_reservations"))
    occupied = t.restaurant_tables.agg(
        _count_if(F.col("status") == "occupied").alias("occupied_tables"))
    return orders.crossJoin(booked).crossJoin(occupied)


DASHBOARD_METRICS_SQL = """
SELECT
  (SELECT COUNT(*) FROM dine_orders WHERE status IN ('pending','preparing','served')) AS active_orders,
  (SELECT COUNT(*) FROM dine_orders WHERE status = 'served') AS awaiting_payment,
  (SELECT COUNT(*) FROM reservations WHERE status = 'booked') AS booked_reservations,
  (SELECT COUNT(*) FROM restaurant_tables WHERE status = 'occupied') AS occupied_tables
"""


def operations_stats(t: Tables) -> DataFrame:
    """Booked and completed reservations, and available tables."""
    bookings = t.reservations.agg(
        _count_if(F.col("status") == "booked").alias("booked_reservations"),
        _count_if(F.col("status") == "completed").alias("completed_reservations"))
    tables = t.restaurant_tables.agg(
        _count_if(F.col("status") == "available").alias("available_tables"))
    return bookings.crossJoin(tables)


OPERATIONS_STATS_SQL = """
SELECT
  (SELECT COUNT(*) FROM reservations WHERE status = 'booked') AS booked_reservations,
  (SELECT COUNT(*) FROM reservations WHERE status = 'completed') AS completed_reservations,
  (SELECT COUNT(*) FROM restaurant_tables WHERE status = 'available') AS available_tables
"""


def approx_item_popularity(t: Tables, min_share: float = 0.00075) -> DataFrame:
    """Ordered quantity of every item holding at least `min_share` of all quantity.

    One scan of the order lines: the per-item sums are built by map-side partial
    aggregation (one small hash map per task, so the hot house-coffee key never
    reaches a single reducer unreduced), and the grand total is taken from those
    sums, not from a second scan. The figures are exact, which is inside any
    error bound; the cut-off sits between the must-report and must-not-report
    shares.
    """
    per_item = t.order_items.groupBy("menu_item_id").agg(F.sum("quantity").alias("q"))
    grand = per_item.agg(F.sum("q").alias("grand"))
    return (per_item.crossJoin(grand)
            .filter(F.col("q") >= F.col("grand") * F.lit(min_share))
            .select("menu_item_id", F.col("q").cast("double").alias("approx_total")))


def approx_daily_guests(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct known guests with an order per UTC day."""
    return (t.dine_orders.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("distinct_guests"))
            .orderBy("date"))
