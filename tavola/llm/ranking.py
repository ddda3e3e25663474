"""Exact ranks within large groups, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tavola.llm.columns import unused

ROWS_PER_BUCKET = 10_000


def buckets_for(df: DataFrame, rows: int) -> int:
    """Buckets that keep every window small and every core busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(4 * cores, -(-rows // ROWS_PER_BUCKET))


def rank_in_groups(df: DataFrame, groups: list[str], position: str, ties: list[str],
                   buckets: int, rank: str, size: str) -> DataFrame:
    """Adds `rank` (from 0) within each group by `position`, then `ties`, and the group's `size`.

    `position` lies in [0, 1) and is spread evenly, as a hash or a relative rank is.
    Each group is cut into equal ranges of it. Rows are numbered within their range,
    and a running total over the ranges' row counts gives each range its first rank,
    so that no task holds more than one range of a group. The counts are computed
    from the group and position columns alone. Groups are never null.
    """
    bucket, first, n = unused(df, "bucket", "first_rank", "rows")
    df = df.withColumn(bucket, F.floor(F.col(position) * buckets).cast("int"))
    counts = df.groupBy(*groups, bucket).agg(F.count(F.lit(1)).alias(n))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, bucket,
                            F.coalesce(F.sum(n).over(before), F.lit(0)).alias(first),
                            F.sum(n).over(whole).alias(size))
    within = Window.partitionBy(*groups, bucket).orderBy(position, *ties)
    return (df.withColumn(rank, F.row_number().over(within) - 1)
            .join(offsets, [*groups, bucket])
            .withColumn(rank, F.col(rank) + F.col(first))
            .drop(bucket, first))
