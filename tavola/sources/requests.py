"""The write-request log as typed commands.

One HTTP write request is one row: `seq` is its arrival order, `issued_at` the
client's clock. Exact repeated rows are dropped (they share `seq`), malformed
requests stay as flagged rows, and each body is parsed once into VARIANT so
that the operators can read fields with their JSON types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tavola.functions.json_fields import is_object, json_string, with_parsed
from tavola.functions.text import clean_text
from tavola.sources.storage import stored_step
from tavola.sources.tables import Tables

# (kind, method, path pattern); `{id}` is one path segment.
ROUTES = (
    ("place_order", "POST", r"^/orders$"),
    ("advance_order", "PUT", r"^/orders/([^/]+)$"),
    ("cancel_order", "DELETE", r"^/orders/([^/]+)$"),
    ("record_payment", "POST", r"^/orders/([^/]+)/payment$"),
    ("book_reservation", "POST", r"^/reservations$"),
    ("set_reservation_status", "PUT", r"^/reservations/([^/]+)/status$"),
    ("set_table_status", "PUT", r"^/tables/([^/]+)/status$"),
    ("add_menu_item", "POST", r"^/menu$"),
    ("set_menu_availability", "PUT", r"^/menu/([^/]+)$"),
)


def _kind() -> Column:
    expr = None
    for kind, method, pattern in ROUTES:
        cond = (F.col("method") == method) & F.col("path").rlike(pattern)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr.otherwise("unknown")


def _target_id() -> Column:
    segment = F.regexp_extract("path", r"^/[a-z]+/([^/]+)(/[a-z]+)?$", 1)
    return F.when(segment.rlike(r"^[0-9]+$"), segment.try_cast("bigint"))


def commands(t: Tables, kind: str | None = None) -> DataFrame:
    """Distinct requests with `kind`, `target_id` and the parsed body `v`.

    Repeated rows are dropped by `seq` before the body is parsed; with `kind`
    the log is filtered on method first (pushed into the scan). The log is
    hash-partitioned on `seq` into the configured number of shuffle partitions:
    the deduplication reuses that partitioning, and body parsing, the CPU-heavy
    part, is spread over all of them instead of being coalesced into a few
    tasks because the log is small in bytes.
    """
    log = t.api_requests
    if kind is not None:
        method = next(m for k, m, _ in ROUTES if k == kind)
        log = log.filter(F.col("method") == method)
    setting = str(t.spark.conf.get("spark.sql.shuffle.partitions"))
    parts = int(setting) if setting.isdigit() else t.spark.sparkContext.defaultParallelism
    reqs = (log.repartition(parts, "seq").dropDuplicates(["seq"])
            .withColumn("kind", _kind())
            .withColumn("target_id", F.when(F.col("kind") != "unknown", _target_id())))
    if kind is not None:
        reqs = reqs.filter(F.col("kind") == kind)
    return with_parsed(reqs, "body", "v")


def parse_requests(t: Tables) -> DataFrame:
    """`seq, issued_at, kind, target_id, body_ok, status, payment_method` per request."""
    reqs = commands(t)
    body_ok = is_object(F.col("v")) | ((F.col("kind") == "cancel_order") & F.col("body").isNull())
    return reqs.select("seq", "issued_at", "kind", "target_id", body_ok.alias("body_ok"),
                       json_string(F.col("v"), "$.status").alias("status"),
                       json_string(F.col("v"), "$.payment_method").alias("payment_method"))


def contact_columns(v: Column) -> list[Column]:
    """Cleaned `name, phone, email` of a request body and the `anonymous` flag."""
    name = clean_text(json_string(v, "$.customer_name"))
    phone = clean_text(json_string(v, "$.customer_phone"))
    email = F.lower(clean_text(json_string(v, "$.customer_email")))
    anonymous = name.isNull() & phone.isNull() & email.isNull()
    return [name.alias("name"), phone.alias("phone"), email.alias("email"),
            anonymous.alias("anonymous")]


def clean_contacts(df: DataFrame) -> DataFrame:
    """Cleans plain `name, phone, email` text columns the way request contacts are:
    outer white space removed, blank to null, email lower-cased; adds `anonymous`."""
    name, phone = clean_text("name"), clean_text("phone")
    email = F.lower(clean_text("email"))
    return df.withColumns({"name": name, "phone": phone, "email": email}).withColumn(
        "anonymous", F.col("name").isNull() & F.col("phone").isNull() & F.col("email").isNull())


def normalize_contacts(t: Tables) -> DataFrame:
    """Cleaned contact fields of order and booking requests with a JSON object body."""
    v = F.col("v")
    reqs = commands(t, "place_order").unionByName(commands(t, "book_reservation"))
    # Stored, as a filter on a contact would otherwise parse each body again for every field.
    read = stored_step(reqs.select("seq", is_object(v).alias("object"), *contact_columns(v)))
    return read.filter("object").drop("object")
