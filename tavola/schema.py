"""Declared schema of the dine-in service tables, their enumerations and rules.

Everything the integrity checks and the loaders need is stated here as data, so
the checks are generated from one description instead of being written per table.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)
TS = T.TimestampType()
STR = T.StringType()
BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Declared columns of the ten stored tables, in stored order.
SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(("id", ID, False), ("name", STR, False), ("created_at", TS, False)),
    "restaurant_tables": _struct(
        ("id", ID, False), ("table_number", INT, False), ("capacity", INT, False),
        ("status", STR, False), ("created_at", TS, False), ("updated_at", TS, False)),
    "menu_items": _struct(
        ("id", ID, False), ("name", STR, False), ("price", MONEY, False),
        ("category_id", ID, False), ("available", BOOL, False),
        ("created_at", TS, False), ("updated_at", TS, False)),
    "customers": _struct(
        ("id", ID, False), ("name", STR, False), ("phone", STR, True), ("email", STR, True),
        ("created_at", TS, False), ("updated_at", TS, False)),
    "dine_orders": _struct(
        ("id", ID, False), ("customer_id", ID, True), ("table_id", ID, False),
        ("status", STR, False), ("notes", STR, True),
        ("created_at", TS, False), ("updated_at", TS, False)),
    "order_items": _struct(
        ("id", ID, False), ("order_id", ID, False), ("menu_item_id", ID, False),
        ("quantity", INT, False), ("unit_price_at_order", MONEY, False), ("created_at", TS, False)),
    "order_status_history": _struct(
        ("id", ID, False), ("order_id", ID, False), ("old_status", STR, True),
        ("new_status", STR, False), ("changed_at", TS, False)),
    "payments": _struct(
        ("id", ID, False), ("order_id", ID, False), ("amount", MONEY, False),
        ("payment_method", STR, False), ("payment_status", STR, False),
        ("paid_at", TS, False), ("created_at", TS, False)),
    "reservations": _struct(
        ("id", ID, False), ("customer_id", ID, False), ("table_id", ID, False),
        ("reservation_time", TS, False), ("guest_count", INT, False), ("status", STR, False),
        ("notes", STR, True), ("created_at", TS, False), ("updated_at", TS, False)),
    "api_requests": _struct(
        ("seq", ID, False), ("issued_at", TS, False), ("method", STR, False),
        ("path", STR, False), ("body", STR, True)),
}

# The nine domain tables (the request log is input, not domain state).
DOMAIN_TABLES: tuple[str, ...] = (
    "categories", "restaurant_tables", "menu_items", "customers", "dine_orders",
    "order_items", "order_status_history", "payments", "reservations",
)
ALL_TABLES: tuple[str, ...] = DOMAIN_TABLES + ("api_requests",)

# Enumerations, exactly as stored (case-sensitive).
ORDER_STATUSES = ("pending", "preparing", "served", "paid", "cancelled")
ACTIVE_ORDER_STATUSES = ("pending", "preparing", "served")
TABLE_STATUSES = ("available", "occupied", "reserved", "maintenance")
RESERVATION_STATUSES = ("booked", "completed", "cancelled")
PAYMENT_METHODS = ("cash", "card", "upi")
PAYMENT_STATUSES = ("pending", "completed", "refunded")

# Allowed order status changes made by a status update.
ORDER_TRANSITIONS = (
    ("pending", "preparing"), ("pending", "cancelled"),
    ("preparing", "served"), ("preparing", "cancelled"),
    ("served", "paid"),
)

# Largest value of a decimal(10,2) column.
MAX_MONEY = "99999999.99"

# Column length limits (characters).
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "categories": {"name": 50},
    "customers": {"name": 100, "phone": 20, "email": 120},
    "restaurant_tables": {"status": 20},
    "menu_items": {"name": 100},
    "dine_orders": {"status": 20},
    "order_status_history": {"old_status": 20, "new_status": 20},
    "payments": {"payment_method": 20, "payment_status": 20},
    "reservations": {"status": 20},
}

# Columns that must be above zero.
POSITIVE_COLUMNS: dict[str, tuple[str, ...]] = {
    "restaurant_tables": ("table_number", "capacity"),
    "menu_items": ("price",),
    "order_items": ("quantity", "unit_price_at_order"),
    "payments": ("amount",),
    "reservations": ("guest_count",),
}

# Columns restricted to a value list.
VALUE_LISTS: dict[str, dict[str, tuple[str, ...]]] = {
    "restaurant_tables": {"status": TABLE_STATUSES},
    "dine_orders": {"status": ORDER_STATUSES},
    "order_status_history": {"old_status": ORDER_STATUSES, "new_status": ORDER_STATUSES},
    "payments": {"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
    "reservations": {"status": RESERVATION_STATUSES},
}

# Name columns that may not be blank (only U+0020 spaces are stripped).
NOT_BLANK: dict[str, tuple[str, ...]] = {
    "categories": ("name",),
    "customers": ("name",),
    "menu_items": ("name",),
}

# Nullable columns (every other column is NOT NULL).
NULLABLE: dict[str, tuple[str, ...]] = {
    "customers": ("phone", "email"),
    "dine_orders": ("customer_id", "notes"),
    "order_status_history": ("old_status",),
    "reservations": ("notes",),
}

# Primary and unique keys: (table, key columns); null values are exempt.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = tuple(
    (t, ("id",)) for t in DOMAIN_TABLES
) + (
    ("categories", ("name",)),
    ("restaurant_tables", ("table_number",)),
    ("customers", ("phone",)),
    ("customers", ("email",)),
    ("menu_items", ("name", "category_id")),
    ("order_items", ("order_id", "menu_item_id")),
    ("payments", ("order_id",)),
)

# Foreign keys: (child table, column, parent table, action on parent delete).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("menu_items", "category_id", "categories", "restrict"),
    ("dine_orders", "customer_id", "customers", "set_null"),
    ("dine_orders", "table_id", "restaurant_tables", "restrict"),
    ("order_items", "order_id", "dine_orders", "cascade"),
    ("order_items", "menu_item_id", "menu_items", "restrict"),
    ("order_status_history", "order_id", "dine_orders", "cascade"),
    ("payments", "order_id", "dine_orders", "cascade"),
    ("reservations", "customer_id", "customers", "cascade"),
    ("reservations", "table_id", "restaurant_tables", "restrict"),
)

# Name stored for a guest created without a name.
WALK_IN_NAME = "Walk-in Guest"
