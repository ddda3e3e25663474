"""Order totals, the order detail and dashboard views, order lines and bills.

Totals are aggregated per order before they meet the orders, so no join fans out
over raw lines. Joins to the dining-table and menu dimensions are left to
size-based planning: a dimension under the broadcast threshold is broadcast,
a larger one is sort-merge joined and adaptive execution splits the partitions
of the hot keys (the shared bar counter, the house coffee).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola.sources.tables import Tables

TOTAL = "decimal(20,2)"


def line_amount(qty="quantity", price="unit_price_at_order") -> F.Column:
    return (F.col(qty).cast("decimal(10,0)") * F.col(price)).cast(TOTAL)


def order_totals(t: Tables) -> DataFrame:
    """Exact total and line count per order id found in the lines."""
    return (t.order_items.groupBy("order_id")
            .agg(F.sum(line_amount()).cast(TOTAL).alias("total"),
                 F.count(F.lit(1)).alias("line_count")))


ORDER_TOTALS_SQL = """
SELECT order_id, CAST(SUM(quantity * unit_price_at_order) AS DECIMAL(20,2)) AS total,
  COUNT(*) AS line_count
FROM order_items GROUP BY order_id
"""


def first_payment(t: Tables) -> DataFrame:
    """The lowest-id payment of each order, whatever its status."""
    best = F.min(F.struct("id", "payment_method", "payment_status", "paid_at"))
    return (t.payments.groupBy("order_id").agg(best.alias("p"))
            .select(F.col("order_id").alias("id"), F.col("p.id").alias("payment_id"),
                    F.col("p.payment_method").alias("payment_method"),
                    F.col("p.payment_status").alias("payment_status"),
                    F.col("p.paid_at").alias("paid_at")))


SUMMARY_COLUMNS = (
    "id", "status", "notes", "created_at", "updated_at", "table_id", "table_number",
    "table_capacity", "customer_id", "customer_name", "customer_phone", "customer_email",
    "total_amount", "payment_id", "payment_method", "payment_status", "paid_at",
)


def order_summary(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """One wide row per order on a known table: table, guest, total and first payment.

    `ids` (a DataFrame with an `id` column) restricts the orders; the restriction
    is applied to the lines and payments before they are aggregated.
    """
    orders, lines, payments = t.dine_orders, t.order_items, t.payments
    if ids is not None:
        keys = ids.select("id").distinct()
        orders = orders.join(keys, "id", "left_semi")
        lines = lines.join(keys.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
        payments = payments.join(keys.withColumnRenamed("id", "order_id"), "order_id",
                                 "left_semi")
    sub = t.replace(order_items=lines, payments=payments)
    tables = t.restaurant_tables.select(F.col("id").alias("table_id"), "table_number",
                                        F.col("capacity").alias("table_capacity"))
    guests = t.customers.select(F.col("id").alias("customer_id"),
                                F.col("name").alias("customer_name"),
                                F.col("phone").alias("customer_phone"),
                                F.col("email").alias("customer_email"))
    totals = order_totals(sub).select(F.col("order_id").alias("id"), "total")
    out = (orders.join(tables, "table_id")
           .join(guests, "customer_id", "left")
           .join(totals, "id", "left")
           .join(first_payment(sub), "id", "left")
           .withColumn("total_amount", F.coalesce("total", F.lit(0).cast(TOTAL))))
    return out.select(*SUMMARY_COLUMNS)


ORDER_SUMMARY_SQL = """
SELECT o.id, o.status, o.notes, o.created_at, o.updated_at, o.table_id, t.table_number,
  t.capacity AS table_capacity, o.customer_id, c.name AS customer_name,
  c.phone AS customer_phone, c.email AS customer_email,
  CAST(COALESCE(s.total, 0) AS DECIMAL(20,2)) AS total_amount,
  p.id AS payment_id, p.payment_method, p.payment_status, p.paid_at
FROM dine_orders o
JOIN restaurant_tables t ON t.id = o.table_id
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN (SELECT order_id, SUM(quantity * unit_price_at_order) total FROM order_items GROUP BY 1) s
  ON s.order_id = o.id
LEFT JOIN (SELECT * FROM payments WHERE id IN (SELECT MIN(id) FROM payments GROUP BY order_id)) p
  ON p.order_id = o.id
"""


def order_listing(t: Tables) -> DataFrame:
    """All summarised orders, newest first."""
    return (order_summary(t)
            .select("id", "status", "notes", "created_at", "table_id", "table_number",
                    "customer_name", "customer_phone", "total_amount", "payment_method",
                    "payment_status", "paid_at")
            .orderBy(F.desc("created_at"), F.desc("id")))


ORDER_LISTING_SQL = f"""
SELECT id, status, notes, created_at, table_id, table_number, customer_name, customer_phone,
  total_amount, payment_method, payment_status, paid_at
FROM ({ORDER_SUMMARY_SQL}) s ORDER BY created_at DESC, id DESC
"""


def order_lines(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Lines of known menu items with the item's current name and the price charged."""
    lines = t.order_items
    if ids is not None:
        lines = lines.join(ids.select(F.col("id").alias("order_id")).distinct(), "order_id",
                           "left_semi")
    items = t.menu_items.select(F.col("id").alias("menu_item_id"),
                                F.col("name").alias("menu_item_name"))
    return (lines.join(items, "menu_item_id")
            .select("id", "order_id", "menu_item_id", "quantity", "unit_price_at_order",
                    "created_at", "menu_item_name",
                    F.col("unit_price_at_order").alias("price"))
            .orderBy("order_id", "id"))


ORDER_LINES_SQL = """
SELECT oi.id, oi.order_id, oi.menu_item_id, oi.quantity, oi.unit_price_at_order, oi.created_at,
  m.name AS menu_item_name, oi.unit_price_at_order AS price
FROM order_items oi JOIN menu_items m ON m.id = oi.menu_item_id
ORDER BY oi.order_id, oi.id
"""


def order_bills(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """The bill of every summarised order: lines by line id, total and item count.

    A bill's list holds one order's lines, so the per-group collection is bounded
    by the size of an order, never by the size of the table.
    """
    items = t.menu_items.select(F.col("id").alias("menu_item_id"), F.col("name"))
    lines = t.order_items
    if ids is not None:
        lines = lines.join(ids.select(F.col("id").alias("order_id")).distinct(), "order_id",
                           "left_semi")
    billed = (lines.join(items, "menu_item_id")
              .groupBy("order_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("id"), F.col("name"), F.col("quantity"),
                  F.col("unit_price_at_order").alias("price"),
                  line_amount().alias("subtotal")))).alias("sorted"))
              .select(F.col("order_id"),
                      F.transform("sorted", lambda x: F.struct(
                          x["name"].alias("name"), x["quantity"].alias("quantity"),
                          x["price"].alias("price"), x["subtotal"].alias("subtotal")))
                      .alias("items"),
                      F.aggregate("sorted", F.lit(0).cast(TOTAL),
                                  lambda acc, x: (acc + x["subtotal"]).cast(TOTAL))
                      .alias("total"),
                      F.size("sorted").cast("bigint").alias("item_count")))
    summary = order_summary(t, ids).select(F.col("id").alias("order_id"), "status",
                                           "table_number", "customer_name")
    empty = F.array().cast("array<struct<name:string,quantity:int,"
                           "price:decimal(10,2),subtotal:decimal(20,2)>>")
    return (summary.join(billed, "order_id", "left")
            .select("order_id", "status", "table_number", "customer_name",
                    F.coalesce("items", empty).alias("items"),
                    F.coalesce("total", F.lit(0).cast(TOTAL)).alias("total"),
                    F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count")))
