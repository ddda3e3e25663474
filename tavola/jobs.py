"""Runnable jobs: each takes a SparkSession and the folder holding the stored tables.

These are the entry points a scheduler calls. Each loads the snapshot lazily
with its declared schema and returns the result as a DataFrame; jobs that store
tables write a new committed version under the session's shared work folder
(`spark.checkpoint.dir`).
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tavola.operators import baskets, demand, integrity, menu, occupancy, orders, reports, \
    reservations, seating, validation
from tavola.plans import bookings, customers, guest_merge, menu_changes, nightly, order_changes, \
    replay, seating_changes, sharing
from tavola.plans.common import Change, store_change
from tavola.sources import io, requests
from tavola.sources.storage import scratch_path
from tavola.sources.tables import Tables, load_tables
from tavola.streaming import jobs as streams

# Parameters the jobs run with.
SEARCH_TEXT = "  CRÈME "
AS_OF = seating.AS_OF


def _t(spark: SparkSession, path: str) -> Tables:
    return load_tables(spark, path)


def _stored(spark: SparkSession, path: str, command: Callable[[Tables], Change]) -> DataFrame:
    """Applies a command batch, stores the tables it changed and returns its outcomes."""
    t = _t(spark, path)
    return store_change(t, command(t), scratch_path(spark, "tables"))


# Sources and sinks
def load_tables_report(spark: SparkSession, path: str) -> DataFrame:
    return io.table_shapes(_t(spark, path))


def write_tables(spark: SparkSession, path: str) -> DataFrame:
    target = scratch_path(spark, "tables")
    io.write_tables(_t(spark, path), target)
    return io.written_counts(spark, target)


def dump_tables(spark: SparkSession, path: str) -> DataFrame:
    return io.dump_tables(_t(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return io.table_row_counts(_t(spark, path))


def ingest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return io.ingest_snapshot(_t(spark, path), scratch_path(spark, "ingest"))


def parse_requests(spark: SparkSession, path: str) -> DataFrame:
    return requests.parse_requests(_t(spark, path))


# Integrity
def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_constraints(_t(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_unique(_t(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_foreign_keys(_t(spark, path))


def integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    return integrity.integrity_audit(_t(spark, path))


def status_log_audit(spark: SparkSession, path: str) -> DataFrame:
    return integrity.status_log_audit(_t(spark, path))


def payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return integrity.payment_reconciliation(_t(spark, path))


def reconcile_table_status(spark: SparkSession, path: str) -> DataFrame:
    return seating_changes.reconcile_and_store(_t(spark, path), AS_OF,
                                               scratch_path(spark, "tables"))


# Menu
def menu_listing(spark: SparkSession, path: str) -> DataFrame:
    return menu.menu_listing(_t(spark, path))


def category_listing(spark: SparkSession, path: str) -> DataFrame:
    return menu.category_listing(_t(spark, path))


def menu_search(spark: SparkSession, path: str) -> DataFrame:
    return menu.menu_search(_t(spark, path), SEARCH_TEXT)


def menu_by_category(spark: SparkSession, path: str) -> DataFrame:
    return menu.menu_by_category(_t(spark, path))


def orderable_menu(spark: SparkSession, path: str) -> DataFrame:
    return menu.orderable_menu(_t(spark, path))


def menu_availability_stats(spark: SparkSession, path: str) -> DataFrame:
    return menu.menu_availability_stats(_t(spark, path))


def category_item_counts(spark: SparkSession, path: str) -> DataFrame:
    return menu.category_item_counts(_t(spark, path))


def menu_performance(spark: SparkSession, path: str) -> DataFrame:
    return demand.menu_performance(_t(spark, path))


def demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    return demand.demand_forecast(_t(spark, path))


def add_menu_items(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, menu_changes.add_menu_items)


def set_menu_availability(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, menu_changes.set_menu_availability)


# Customers
def normalize_contacts(spark: SparkSession, path: str) -> DataFrame:
    return requests.normalize_contacts(_t(spark, path))


def match_customers(spark: SparkSession, path: str) -> DataFrame:
    return customers.match_customers(_t(spark, path))


def find_or_create_customers(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, customers.find_or_create_customers)


def customer_match_groups(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_match_groups(_t(spark, path))


def merge_guests(spark: SparkSession, path: str) -> DataFrame:
    """Merges the guest list of `guest_snapshot`, which has the columns of `customers`."""
    t = _t(spark, path)
    guests = spark.read.parquet(f"{path}/guest_snapshot.parquet").select(*t.customers.columns)
    t = t.replace(customers=guests)
    return store_change(t, guest_merge.merge_guests(t), scratch_path(spark, "tables"))


def share_safe_copy(spark: SparkSession, path: str) -> DataFrame:
    """Stores a copy without guest contacts. Set `spark.tavola.sharing.secret` to give guests
    the same replacements in several copies; otherwise each copy has a secret of its own."""
    secret = spark.conf.get("spark.tavola.sharing.secret", None) or secrets.token_hex(32)
    return sharing.share_safe_copy(_t(spark, path), spark.read.parquet(f"{path}/guest_snapshot.parquet"),
                                   secret, scratch_path(spark, "shared-copy"))


# Orders
def merge_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return validation.merge_order_lines(_t(spark, path))


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_totals(_t(spark, path))


def order_summary(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_summary(_t(spark, path))


def order_listing(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_listing(_t(spark, path))


def order_lines(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_lines(_t(spark, path))


def order_bills(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_bills(_t(spark, path))


def quote_carts(spark: SparkSession, path: str) -> DataFrame:
    return validation.quote_carts(_t(spark, path))


def validate_orders(spark: SparkSession, path: str) -> DataFrame:
    return validation.validate_orders(_t(spark, path))


def validate_transitions(spark: SparkSession, path: str) -> DataFrame:
    return validation.validate_transitions(_t(spark, path))


def place_orders(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, order_changes.place_orders)


def advance_orders(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, order_changes.advance_orders)


def cancel_orders(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, order_changes.cancel_orders)


def record_payments(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, order_changes.record_payments)


# Reports
def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_revenue(_t(spark, path))


def popular_items(spark: SparkSession, path: str) -> DataFrame:
    return reports.popular_items(_t(spark, path))


def payment_mix(spark: SparkSession, path: str) -> DataFrame:
    return reports.payment_mix(_t(spark, path))


def table_usage(spark: SparkSession, path: str) -> DataFrame:
    return reports.table_usage(_t(spark, path))


def report_totals(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_totals(_t(spark, path))


def dashboard_metrics(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_metrics(_t(spark, path))


def operations_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.operations_stats(_t(spark, path))


def approx_item_popularity(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_item_popularity(_t(spark, path))


def approx_daily_guests(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_daily_guests(_t(spark, path))


def items_ordered_together(spark: SparkSession, path: str) -> DataFrame:
    return baskets.items_ordered_together(_t(spark, path))


def service_times(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.service_times(_t(spark, path))


# Reservations
def free_booking_windows(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.free_booking_windows(_t(spark, path))


def reservation_listing(spark: SparkSession, path: str) -> DataFrame:
    return reservations.reservation_listing(_t(spark, path))


def validate_reservations(spark: SparkSession, path: str) -> DataFrame:
    return validation.validate_reservations(_t(spark, path))


def reservation_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return validation.reservation_conflicts(_t(spark, path))


def book_reservations(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, bookings.book_reservations)


def set_reservation_status(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, bookings.set_reservation_status)


def upcoming_reservations(spark: SparkSession, path: str) -> DataFrame:
    return reservations.upcoming_reservations(_t(spark, path))


def stored_booking_overlaps(spark: SparkSession, path: str) -> DataFrame:
    return reservations.stored_booking_overlaps(_t(spark, path))


def replay_bookings_serial(spark: SparkSession, path: str) -> DataFrame:
    return bookings.replay_bookings_serial(_t(spark, path))


# Dining tables
def table_overview(spark: SparkSession, path: str) -> DataFrame:
    return seating.table_overview(_t(spark, path), AS_OF)


def derive_table_status(spark: SparkSession, path: str) -> DataFrame:
    return seating.derive_table_status(_t(spark, path), AS_OF)


def set_table_status(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, seating_changes.set_table_status)


def eligible_tables(spark: SparkSession, path: str) -> DataFrame:
    return seating.eligible_tables(_t(spark, path), AS_OF)


def table_occupancy(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.table_occupancy(_t(spark, path))


def peak_hours(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.peak_hours(_t(spark, path))


def table_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return seating.table_snapshot(_t(spark, path))


# Whole-log replay and streams
def replay_request_log(spark: SparkSession, path: str) -> DataFrame:
    return replay.replay_request_log(_t(spark, path), scratch_path(spark, "replay"))


def nightly_refresh(spark: SparkSession, path: str) -> DataFrame:
    return nightly.nightly_refresh(_t(spark, path), scratch_path(spark, "nightly"),
                                   scratch_path(spark, "published"))


def apply_command_stream(spark: SparkSession, path: str) -> DataFrame:
    return streams.apply_command_stream(spark, f"{path}/api_requests.parquet*", path,
                                        scratch_path(spark, "command-stream"))


def order_status_stream(spark: SparkSession, path: str) -> DataFrame:
    return streams.order_status_stream(spark, f"{path}/order_status_history.parquet*",
                                       scratch_path(spark, "status-stream"))
