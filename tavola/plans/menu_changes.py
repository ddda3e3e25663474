"""Menu commands: adding items and switching their availability.

Both are set-based: the only interaction between requests of one batch is that
the first accepted (name, category) blocks later ones, and that the last
accepted availability of an item wins. Both are per-key `min`/`max` aggregates.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tavola import schema as S
from tavola.functions.json_fields import above_zero, is_object, json_bool, json_number, json_string, \
    json_type, json_whole
from tavola.functions.text import strip_ws
from tavola.plans.common import Change
from tavola.plans.rows import append_rows, update_rows
from tavola.sources.requests import commands
from tavola.sources.tables import Tables


def add_menu_items(t: Tables) -> Change:
    """Validate add-item requests in arrival order and append the accepted items."""
    reqs = commands(t, "add_menu_item")
    v = F.col("v")
    name_raw = json_string(v, "$.name")
    price = json_number(v, "$.price")
    avail_type = json_type(v, "$.available")
    parsed = reqs.select(
        "seq", "issued_at", is_object(v).alias("obj"),
        strip_ws(name_raw).alias("name"),
        above_zero(v, "$.price").alias("price_ok"),
        F.round(price, 2).alias("price_r"),
        json_whole(v, "$.category_id").alias("category_id"),
        F.when(avail_type.isNull() | (avail_type == "VOID"), F.lit(True))
        .when(avail_type == "BOOLEAN", json_bool(v, "$.available")).alias("available"),
        (avail_type.isNotNull() & ~avail_type.isin("VOID", "BOOLEAN")).alias("avail_bad"))
    cats = t.categories.select(F.col("id").alias("category_id"), F.lit(True).alias("cat_known"))
    stored = (t.menu_items.select("name", "category_id").distinct()
              .withColumn("stored_dup", F.lit(True)))
    j = (parsed.join(F.broadcast(cats), "category_id", "left")
         .join(stored, ["name", "category_id"], "left"))
    base_reason = (
        F.when(~F.col("obj"), "invalid_body")
        .when(F.col("name").isNull() | (F.col("name") == ""), "name_required")
        .when(~F.col("price_ok"), "invalid_price")
        .when(F.col("category_id").isNull() | (F.col("category_id") <= 0), "invalid_category")
        .when(F.col("cat_known").isNull() | (F.length("name") > 100)
              | ~F.coalesce((F.col("price_r") > 0) & (F.col("price_r") <= F.lit(S.MAX_MONEY).cast("decimal(12,2)")),
                            F.lit(False))
              | F.col("avail_bad") | F.col("stored_dup").isNotNull(), "constraint_violation"))
    j = j.withColumn("base_reason", base_reason)
    first = (j.filter(F.col("base_reason").isNull()).groupBy("name", "category_id")
             .agg(F.min("seq").alias("first_seq")))
    j = j.join(first, ["name", "category_id"], "left")
    reason = F.coalesce(F.col("base_reason"),
                        F.when(F.col("seq") != F.col("first_seq"), F.lit("constraint_violation")))
    out = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = out.select(
        "seq", "accepted", "reason", "name",
        F.when(F.col("price_ok"), F.col("price_r").try_cast("decimal(10,2)")).alias("price"),
        "category_id", "available")
    added = out.filter("accepted").select(
        "seq", "issued_at", "name", F.col("price_r").alias("price"), "category_id", "available")
    return Change(lambda: append_rows(t, "menu_items", added), outcomes)


def set_menu_availability(t: Tables) -> Change:
    """Apply availability updates; an item keeps the value of its last accepted request."""
    reqs = commands(t, "set_menu_availability")
    v = F.col("v")
    parsed = reqs.select("seq", "issued_at", F.col("target_id").alias("item_id"),
                         F.when(is_object(v), json_bool(v, "$.available")).alias("req_available"))
    items = t.menu_items.select(F.col("id").alias("item_id"), F.lit(True).alias("known"))
    j = parsed.join(items, "item_id", "left")
    reason = (F.when(F.col("req_available").isNull(), "invalid_availability")
              .when(F.col("known").isNull(), "item_not_found"))
    out = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = out.select("seq", "item_id", "accepted", "reason",
                          F.when(F.col("accepted"), F.col("req_available")).alias("available"))
    changes = out.filter("accepted").select(F.col("item_id").alias("id"), "seq", "issued_at",
                                            F.col("req_available").alias("available"))
    return Change(lambda: update_rows(t, "menu_items", changes), outcomes)
