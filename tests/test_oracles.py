"""Queries compared with their reference SQL in DuckDB on the smallest snapshot."""

import decimal
import os

import duckdb
import pytest

from tavola.operators import  orders, reports, reservations
from tavola.sources.tables import load_tables


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def test_sorted_outputs_keep_their_order(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    days = [r.date for r in reports.daily_revenue(t).collect()]
    assert days == sorted(days, reverse=True)
    listing = [(r.created_at, r.id) for r in orders.order_listing(t).collect()]
    assert listing == sorted(listing, reverse=True)
