"""Merging guest records that stand for the same guest."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola.functions.text import strip_ws
from tavola.plans.common import Change
from tavola.plans.customers import customer_match_groups
from tavola.sources.storage import stored_step
from tavola.sources.tables import Tables


def merge_guests(t: Tables) -> Change:
    """One guest for all records linked by a phone or email; orders and bookings follow.

    The record with the lowest id remains. It takes the phone and the email of the lowest id
    that has one. Orders and reservations of the others get its id; unknown and missing
    customer ids stay as they are. The outcome has one row per remaining guest: `guest_id,
    name, phone, email, merged_records, order_count, reservation_count`.
    """
    groups = customer_match_groups(t).select(F.col("customer_id").alias("id"), "group_id")
    c = stored_step(t.customers.join(groups, "id", "left").withColumns({
        "guest_id": F.coalesce("group_id", "id"), "phone": strip_ws("phone"),
        "email": F.lower(strip_ws("email"))}).drop("group_id"))
    first = lambda col: F.min(F.when(F.col(col) != "", F.struct("id", col)))[col].alias(col)
    own = F.min(F.struct("id", "name", "created_at", "updated_at"))
    merged = stored_step(c.groupBy("guest_id").agg(
        own.alias("own"), first("phone"), first("email"), F.count(F.lit(1)).alias("merged_records")))

    record = c.select(F.col("id").alias("customer_id"), "guest_id")

    def count(rows: DataFrame, name: str) -> DataFrame:
        """Rows per remaining guest, counted per record before they are moved."""
        return (rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
                .join(record, "customer_id").groupBy("guest_id").agg(F.sum("n").alias(name)))

    outcome = (merged.join(count(t.dine_orders, "order_count"), "guest_id", "left")
               .join(count(t.reservations, "reservation_count"), "guest_id", "left")
               .select("guest_id", "own.name", "phone", "email", "merged_records",
                       F.coalesce("order_count", F.lit(0)).alias("order_count"),
                       F.coalesce("reservation_count", F.lit(0)).alias("reservation_count")))
    moved = record.filter("customer_id <> guest_id")

    def follow(rows: DataFrame) -> DataFrame:
        return rows.join(moved, "customer_id", "left").withColumn(
            "customer_id", F.coalesce("guest_id", "customer_id")).select(*rows.columns)

    guests = merged.select(F.col("guest_id").alias("id"), "own.name", "phone", "email",
                           "own.created_at", "own.updated_at")
    return Change(t.replace(customers=guests, dine_orders=follow(t.dine_orders),
                            reservations=follow(t.reservations)), outcome)


# Reference SQL: follows shared phones and emails from record to record.
MERGE_GUESTS_SQL = r"""
WITH RECURSIVE c AS (
  SELECT id, name, nullif(regexp_replace(phone, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g'), '') AS phone,
    nullif(lower(regexp_replace(email, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g')), '') AS email
  FROM guest_snapshot),
keys AS (SELECT id, 'p' || phone AS k FROM c WHERE phone IS NOT NULL
  UNION ALL SELECT id, 'e' || email FROM c WHERE email IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b USING (k)),
reach(a, b) AS (SELECT id, id FROM c UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
  WHERE l.b <> r.a),
member AS (SELECT a AS id, min(b) AS guest_id FROM reach GROUP BY a)
SELECT m.guest_id, arg_min(c.name, c.id) AS name, arg_min(c.phone, c.id) AS phone,
  arg_min(c.email, c.id) AS email, count(*) AS merged_records,
  CAST(sum((SELECT count(*) FROM dine_orders o WHERE o.customer_id = c.id)) AS BIGINT) AS order_count,
  CAST(sum((SELECT count(*) FROM reservations r WHERE r.customer_id = c.id)) AS BIGINT) AS reservation_count
FROM member m JOIN c ON c.id = m.id GROUP BY m.guest_id
"""
