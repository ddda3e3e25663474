"""Loading: rows moved, repeated and quarantined."""

from decimal import Decimal

from conftest import STAMP, make_tables
from tavola.sources.io import ingest_snapshot, split_rows
from tavola.sources.storage import scratch_path


def test_loading_shuffles_each_row_once(spark):
    items = [(i, 1, 1, 2, Decimal("3.50"), STAMP) for i in range(3)]
    clean, _ = split_rows(make_tables(spark, order_items=items), "order_items")
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_loading_counts_repeated_and_broken_rows(spark):
    t = make_tables(spark, categories=[(1, "Soup", STAMP), (1, "Soup", STAMP), (2, None, STAMP)])
    counts = {r["table_name"]: r for r in ingest_snapshot(t, scratch_path(spark, "test")).collect()}
    assert tuple(counts["categories"])[1:] == (3, 1, 1, 1)
    assert tuple(counts["payments"])[1:] == (0, 0, 0, 0)
