"""Which menu items are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola.sources.tables import Tables

MIN_ORDERS = 10


def items_ordered_together(t: Tables, min_orders: int = MIN_ORDERS) -> DataFrame:
    """`item_a, item_b, orders_together, lift` of items in at least `min_orders` common orders.

    `lift` says how much more often than chance the two are ordered together. Items in too
    few orders can't be part of such a pair and are left out before pairs are formed. Pairs
    are formed within each order and counted in every task first, so an item that is in very
    many orders is never gathered in one place.
    """
    held = t.order_items.select("order_id", F.col("menu_item_id").alias("item")).distinct()
    orders = t.order_items.agg(F.count_distinct("order_id").alias("orders"))
    common = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    carts = (held.join(common.select("item"), "item", "left_semi").groupBy("order_id")
             .agg(F.collect_list("item").alias("items")).filter(F.size("items") > 1))
    pairs = (carts.select(F.explode("items").alias("item_a"), "items")
             .select("item_a", F.explode(F.filter("items", lambda x: x > F.col("item_a"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .filter(F.col("orders_together") >= min_orders))
    number = lambda name: common.select(F.col("item").alias(name), F.col("n").alias(f"n_{name}"))
    lift = (F.col("orders_together").cast("double") * F.col("orders")
            / (F.col("n_item_a").cast("double") * F.col("n_item_b")))
    return (pairs.join(number("item_a"), "item_a").join(number("item_b"), "item_b").crossJoin(orders)
            .select("item_a", "item_b", "orders_together", lift.alias("lift")))


ITEMS_ORDERED_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, menu_item_id AS item FROM order_items),
counts AS (SELECT item, count(*) AS n FROM held GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together,
  count(*) * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.item < b.item
JOIN counts x ON x.item = a.item JOIN counts y ON y.item = b.item
GROUP BY a.item, b.item, x.n, y.n HAVING count(*) >= {MIN_ORDERS}
"""
