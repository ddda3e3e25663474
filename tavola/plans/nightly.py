"""The night's run: clean tables, apply the request log, renew and publish the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tavola import schema as S
from tavola.operators import reports
from tavola.plans.replay import replay_request_log
from tavola.sources.io import ingest_snapshot, read_written
from tavola.sources.storage import write_version
from tavola.sources.tables import Tables

REPORTS = {"daily_revenue": reports.daily_revenue, "popular_items": reports.popular_items,
           "payment_mix": reports.payment_mix, "table_usage": reports.table_usage}


def changed_rows(before: Tables, after: Tables, name: str) -> DataFrame:
    """`rows_changed`: stored rows with a new value in a column other than `updated_at`."""
    if before.stored_in(name) and set(before.stored_in(name)) <= set(after.stored_in(name) or ()):
        return before.spark.range(1).select(F.lit(0).cast("long").alias("rows_changed"))
    columns = [c for c in before.get(name).columns if c not in ("id", "updated_at")]
    row = F.struct(*columns)
    old = before.get(name).select("id", row.alias("old"))
    new = after.get(name).select("id", row.alias("new"))
    return old.join(new, "id").filter(~F.col("old").eqNullSafe(F.col("new"))).agg(
        F.count(F.lit(1)).alias("rows_changed"))


def nightly_refresh(t: Tables, work: str, published: str) -> DataFrame:
    """Runs the night's job and returns one row per domain table.

    Clean tables and the replay's steps are stored under `work`. Only when the last report is
    written does one commit under `published` make the final tables, the request outcomes,
    the quarantined rows and all reports readable together: see `read_published`. A run that
    stops before that leaves the previous ones in place.

    Returns `table_name, rows_read, rows_repeated, rows_quarantined, rows_added, rows_changed,
    rows_final`.
    """
    spark = t.spark
    read = ingest_snapshot(t, f"{work}/clean").drop("rows_written")
    clean = read_written(spark, f"{work}/clean")
    replay_request_log(Tables(spark, frames={"api_requests": t.api_requests}, folders=clean.folders),
                       f"{work}/applied")
    final = read_written(spark, f"{work}/applied")
    kept = {n: final.folders[n] for n in (*S.DOMAIN_TABLES, "outcomes")}
    kept["quarantine"] = clean.folders["quarantine"]
    renewed = {f"report_{name}": report(final) for name, report in REPORTS.items()}
    write_version(spark, published, renewed, kept=kept)
    counts = []
    for n in S.DOMAIN_TABLES:
        size = lambda tables, name: tables.get(n).agg(F.count(F.lit(1)).alias(name))
        counts.append(size(clean, "rows_clean").crossJoin(size(final, "rows_final"))
                      .crossJoin(changed_rows(clean, final, n)).select(F.lit(n).alias("table_name"), "*"))
    return read.join(reduce(DataFrame.unionByName, counts), "table_name").select(
        "table_name", "rows_read", "rows_repeated", "rows_quarantined",
        (F.col("rows_final") - F.col("rows_clean")).alias("rows_added"), "rows_changed", "rows_final")


def read_published(t: Tables, published: str, name: str) -> DataFrame:
    """A table or report (`report_…`) of the last complete night."""
    folders = read_written(t.spark, published).folders[name]
    return t.spark.read.parquet(*folders)
