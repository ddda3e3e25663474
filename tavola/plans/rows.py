"""Generic row changes: appends with generated ids and defaults, keyed updates that
stamp `updated_at`, and status-log rows for accepted order status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola import schema as S
from tavola.plans.common import with_new_ids
from tavola.sources.tables import Tables

# Column defaults of the stored tables (applied when an appended row leaves them null).
DEFAULTS = {
    "restaurant_tables": {"status": "available"},
    "menu_items": {"available": True},
    "dine_orders": {"status": "pending"},
    "payments": {"payment_status": "completed"},
    "reservations": {"status": "booked"},
}
STAMPED = ("created_at", "updated_at")


def append_rows(t: Tables, table: str, rows: DataFrame) -> Tables:
    """Append `rows` (with `seq`, `issued_at` and any table columns) to `table`.

    Ids continue after the largest stored id in `seq` order; missing columns take
    their default, and created_at / updated_at take `issued_at`.
    """
    target = t.get(table)
    numbered = with_new_ids(rows, target, ["seq"])
    cols = []
    for f in S.SCHEMAS[table].fields:
        if f.name == "id":
            cols.append(F.col("id"))
            continue
        value = F.col(f.name) if f.name in rows.columns else F.lit(None)
        if f.name in DEFAULTS.get(table, {}):
            value = F.coalesce(value, F.lit(DEFAULTS[table][f.name]))
        if f.name in STAMPED or (table == "payments" and f.name == "paid_at"):
            value = F.coalesce(value, F.col("issued_at"))
        cols.append(value.cast(f.dataType).alias(f.name))
    return t.append(**{table: numbered.select(*cols)})


def update_rows(t: Tables, table: str, changes: DataFrame) -> Tables:
    """Apply keyed changes (`id`, `seq`, `issued_at` and new column values) to `table`.

    The latest change per id wins; `updated_at` is stamped with its `issued_at`
    even when no value differs.
    """
    target = t.get(table)
    set_cols = [c for c in changes.columns if c not in ("id", "seq", "issued_at")]
    latest = (changes.groupBy("id")
              .agg(F.max(F.struct("seq", "issued_at", *set_cols)).alias("_c"))
              .select("id", F.lit(True).alias("_hit"),
                      F.col("_c.issued_at").alias("_at"),
                      *[F.col(f"_c.{c}").alias(f"_new_{c}") for c in set_cols]))
    j = target.join(latest, "id", "left")
    cols = []
    for f in S.SCHEMAS[table].fields:
        if f.name in set_cols:
            cols.append(F.when(F.col("_hit").isNotNull(), F.col(f"_new_{f.name}"))
                        .otherwise(F.col(f.name)).alias(f.name))
        elif f.name == "updated_at":
            cols.append(F.coalesce("_at", "updated_at").alias("updated_at"))
        else:
            cols.append(F.col(f.name))
    return t.replace(**{table: j.select(*cols)})


def status_history(t: Tables, changes: DataFrame) -> Tables:
    """Log accepted order status changes (`order_id, old_status, new_status, seq,
    issued_at`) as status-history rows changed at their `issued_at`."""
    rows = changes.select("seq", "issued_at", "order_id", "old_status", "new_status",
                          F.col("issued_at").alias("changed_at"))
    return append_rows(t, "order_status_history", rows)
