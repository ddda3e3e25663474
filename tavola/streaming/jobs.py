"""Structured Streaming jobs: the live dashboard, the order status follower and
the command stream that keeps the stored tables current.

State that must survive a restart is kept as committed table versions named by
micro-batch id: batch N reads the newest version of an earlier batch and writes
its own, so a batch replayed after a failure rewrites the same folder from the
same input and nothing is counted twice. The stream checkpoint records which
input files each batch took, so no input is lost or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, functions as F, types as T

from tavola import schema as S
from tavola.plans.replay import OUTCOMES, Replay
from tavola.sources.io import read_version, write_changes
from tavola.sources.storage import commits, write_version
from tavola.sources.tables import load_tables

CHANGE_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("new_status", T.StringType()),
])

COUNTERS = ("active_orders", "awaiting_payment", "booked_reservations", "occupied_tables")


def _batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def previous_commit(spark: SparkSession, target: str, batch_id: int) -> Row | None:
    """The newest commit made for a batch before `batch_id`."""
    c = commits(spark, target)
    if c is None:
        return None
    return (c.filter(F.col("version") < _batch_version(batch_id))
            .orderBy(F.desc("version"), F.desc("stamp")).first())


def previous_version(spark: SparkSession, target: str, batch_id: int) -> str | None:
    """Folder of the newest commit made for a batch before `batch_id`."""
    row = previous_commit(spark, target, batch_id)
    return f"{target}/{row['folder']}" if row else None


def counter_deltas(changes: DataFrame) -> DataFrame:
    """+1 / -1 per counter for each change from `old_status` to `new_status`."""
    def member(status):
        e = F.col("entity")
        return {
            "active_orders": (e == "order") & status.isin(*S.ACTIVE_ORDER_STATUSES),
            "awaiting_payment": (e == "order") & (status == "served"),
            "booked_reservations": (e == "reservation") & (status == "booked"),
            "occupied_tables": (e == "table") & (status == "occupied"),
        }
    new, old = member(F.col("new_status")), member(F.col("old_status"))
    return changes.select(*[
        (F.coalesce(new[c].cast("long"), F.lit(0)) - F.coalesce(old[c].cast("long"), F.lit(0)))
        .alias(c) for c in COUNTERS])


def live_dashboard(spark: SparkSession, changes_dir: str, work_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Keep the four dashboard counters current from a stream of status changes.

    Runs the stream over what has arrived (available-now trigger) and returns the
    counters. Each micro-batch sums its deltas and adds them to the previous
    batch's counters, so the state is four numbers.
    """
    target = f"{work_dir}/counters"

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = previous_version(spark, target, batch_id)
        sums = counter_deltas(batch).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                           for c in COUNTERS])
        if prev is not None:
            before = spark.read.parquet(f"{prev}/counters.parquet")
            sums = sums.unionByName(before).agg(*[F.sum(c).alias(c) for c in COUNTERS])
        write_version(spark, target, {"counters": sums.coalesce(1)},
                      version=_batch_version(batch_id))

    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (reader.parquet(changes_dir).writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{work_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    last = previous_version(spark, target, 1 << 40)
    if last is None:
        return spark.createDataFrame([(0, 0, 0, 0)], ", ".join(f"{c} long" for c in COUNTERS))
    return spark.read.parquet(f"{last}/counters.parquet").select(
        *[F.col(c).cast("bigint").alias(c) for c in COUNTERS])


def order_status_stream(spark: SparkSession, log_dir: str, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Count orders by their latest logged status, following the log as a stream.

    The latest row of an order is the greatest (changed_at, id); `max` of that
    pair is idempotent and order-free, so repeated rows change nothing and a late
    row with an earlier time never replaces a later one. No watermark is set and
    no row is dropped. Each micro-batch reduces its rows per order and merges
    them into the previous batch's per-order table; everything stays in the JVM
    (a per-key Python state function was measured 15x slower here).
    """
    target = f"{work_dir}/latest"
    latest = F.max(F.struct("changed_at", "id", "new_status")).alias("l")

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = previous_version(spark, target, batch_id)
        rows = batch.groupBy("order_id").agg(latest)
        if prev is not None:
            rows = (rows.unionByName(spark.read.parquet(f"{prev}/latest.parquet"))
                    .groupBy("order_id").agg(F.max("l").alias("l")))
        write_version(spark, target, {"latest": rows}, version=_batch_version(batch_id))

    reader = spark.readStream.schema(S.SCHEMAS["order_status_history"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (reader.parquet(log_dir).writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{work_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    last = previous_version(spark, target, 1 << 40)
    if last is None:
        return spark.createDataFrame([], "status string, order_count bigint")
    return (spark.read.parquet(f"{last}/latest.parquet")
            .groupBy(F.col("l.new_status").alias("status"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def apply_command_stream(spark: SparkSession, log_dir: str, tables_path: str, work_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Read the request log as a stream and keep the stored tables current.

    Each micro-batch drops requests already applied by an earlier batch (a copy of
    a request may arrive again), applies the rest in arrival order to the tables that the
    previous batch left, and commits what changed under `work_dir/tables`. Returns
    the outcome of every applied request (`seq, kind, accepted, reason`).
    """
    target = f"{work_dir}/tables"

    def outcomes(commit: Row) -> DataFrame:
        return spark.read.parquet(*commit["tables"]["outcomes"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = previous_commit(spark, target, batch_id)
        before = read_version(spark, last) if last else load_tables(spark, tables_path)
        if last:
            batch = batch.join(outcomes(last).select("seq"), "seq", "left_anti")
        done = Replay(before, batch)
        write_changes(before, done.tables, target, _batch_version(batch_id),
                      others={"outcomes": done.outcomes})

    reader = spark.readStream.schema(S.SCHEMAS["api_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (reader.parquet(log_dir).writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{work_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    last = previous_commit(spark, target, 1 << 40)
    return outcomes(last) if last else spark.createDataFrame([], OUTCOMES)
