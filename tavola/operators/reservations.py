"""Reservation listings, stored-booking overlaps and the serial slot-rule replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola.functions.bands import band_pairs
from tavola.sources.tables import Tables

WINDOW_SECONDS = 90 * 60


def reservation_listing(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Reservations of known guests and tables with guest and table details, by time."""
    res = t.reservations
    if ids is not None:
        res = res.join(ids.select("id").distinct(), "id", "left_semi")
    guests = t.customers.select(F.col("id").alias("customer_id"),
                                F.col("name").alias("customer_name"),
                                F.col("phone").alias("customer_phone"))
    tables = t.restaurant_tables.select(F.col("id").alias("table_id"), "table_number",
                                        F.col("capacity").alias("table_capacity"))
    return (res.join(guests, "customer_id").join(tables, "table_id")
            .select("id", "customer_id", "table_id", "reservation_time", "guest_count", "status",
                    "notes", "created_at", "updated_at", "customer_name", "customer_phone",
                    "table_number", "table_capacity")
            .orderBy("reservation_time", "id"))


RESERVATION_LISTING_SQL = """
SELECT r.id, r.customer_id, r.table_id, r.reservation_time, r.guest_count, r.status, r.notes,
  r.created_at, r.updated_at, c.name AS customer_name, c.phone AS customer_phone,
  t.table_number, t.capacity AS table_capacity
FROM reservations r JOIN customers c ON c.id = r.customer_id
JOIN restaurant_tables t ON t.id = r.table_id
ORDER BY r.reservation_time, r.id
"""


def upcoming_reservations(t: Tables, n: int = 4) -> DataFrame:
    """The `n` earliest booked reservations of the listing, past ones included."""
    return (reservation_listing(t).filter(F.col("status") == "booked")
            .select("id", "reservation_time", "customer_name", "table_number", "guest_count")
            .orderBy("reservation_time", "id").limit(n))


UPCOMING_RESERVATIONS_SQL = """
SELECT r.id, r.reservation_time, c.name AS customer_name, t.table_number, r.guest_count
FROM reservations r JOIN customers c ON c.id = r.customer_id
JOIN restaurant_tables t ON t.id = r.table_id
WHERE r.status = 'booked' ORDER BY r.reservation_time, r.id LIMIT 4
"""


def booked(t: Tables) -> DataFrame:
    return (t.reservations.filter(F.col("status") == "booked")
            .select("id", "table_id", "reservation_time"))


def stored_booking_overlaps(t: Tables, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Pairs of booked reservations on one table at most `window_seconds` apart."""
    b = booked(t)
    pairs = band_pairs(b.select(F.col("id").alias("first_id"), "table_id",
                                F.col("reservation_time").alias("t1")),
                       b.select(F.col("id").alias("second_id"), "table_id",
                                F.col("reservation_time").alias("t2")),
                       "table_id", "t1", "t2", window_seconds)
    return (pairs.filter(F.col("first_id") < F.col("second_id"))
            .select("table_id", "first_id", "second_id",
                    F.abs(F.col("t2").cast("long") - F.col("t1").cast("long")).alias("gap_seconds")))


STORED_BOOKING_OVERLAPS_SQL = """
SELECT a.table_id, a.id AS first_id, b.id AS second_id,
  CAST(ABS(epoch(b.reservation_time) - epoch(a.reservation_time)) AS BIGINT) AS gap_seconds
FROM reservations a JOIN reservations b
  ON a.table_id = b.table_id AND a.id < b.id
 AND ABS(epoch(b.reservation_time) - epoch(a.reservation_time)) <= 5400
WHERE a.status = 'booked' AND b.status = 'booked'
"""
