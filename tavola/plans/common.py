"""Shared pieces of the command plans: results, id assignment, lineage cuts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tavola.sources.io import write_changes
from tavola.sources.storage import shared_dir, stored_step
from tavola.sources.tables import Tables


class Change:
    """The tables after a batch of commands and one outcome row per command.

    `tables` may be given as a function that builds them; it then runs on first
    access, so a caller that only needs the outcomes never pays for the new
    tables (guest creation, for one, runs rounds of Spark jobs).
    """

    def __init__(self, tables: Tables | Callable[[], Tables], outcomes: DataFrame):
        self._tables = tables
        self.outcomes = outcomes

    @property
    def tables(self) -> Tables:
        if callable(self._tables) and not isinstance(self._tables, Tables):
            self._tables = self._tables()
        return self._tables


def store_change(before: Tables, change: Change, target: str) -> DataFrame:
    """Stores what a batch of commands added or changed and returns its outcomes.

    The tables become one new committed version under `target`; the stored snapshot that
    the commands were applied to stays as it is.
    """
    write_changes(before, change.tables, target)
    return change.outcomes


def max_id(df: DataFrame, col: str = "id") -> DataFrame:
    """One-row DataFrame `_id_base`: the largest `col` of `df`, 0 when empty."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias("_id_base"))


def shuffle_partitions(spark: SparkSession) -> int:
    setting = str(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def rank_by(df: DataFrame, order_cols: list[str], out: str = "rank") -> DataFrame:
    """Adds `out` = 1, 2, … in `order_cols` order, without a single-partition sort.

    Spark cuts the rows into ranges of about equal row counts. Rows are numbered inside
    their range, and a running total of the range sizes (one row per range) gives each
    range its first number. The result depends only on the values. The input is
    stored with its ranges, so calling this runs a job.
    """
    ranged = stored_step(
        df.repartitionByRange(shuffle_partitions(df.sparkSession), *order_cols)
        .withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_range").orderBy(*order_cols)
    return (ranged.join(offsets, "_range")
            .withColumn(out, (F.col("_off") + F.row_number().over(w)).cast("bigint"))
            .drop("_range", "_off"))


def with_new_ids(df: DataFrame, existing: DataFrame, order_cols: list[str],
                 out: str = "id") -> DataFrame:
    """Adds ids after the largest existing id, numbered in `order_cols` order."""
    return (rank_by(df, order_cols, "_rank").crossJoin(max_id(existing))
            .withColumn(out, F.col("_id_base") + F.col("_rank")).drop("_rank", "_id_base"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder so later rounds start from it.

    The checkpoint is reliable (it survives the loss of an executor), unlike a
    local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
