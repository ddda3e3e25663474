"""Lookups along a numbered log: what held before a given position.

Positions count from 1 without gaps, so that equal stretches of them hold equally many
rows. A key's rows are looked at stretch by stretch, and only one row per key and stretch
is carried on, however many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

STRETCH = 10_000


def _stretch(at: str) -> F.Column:
    return F.expr(f"{at} div {STRETCH}")


def latest_before(queries: DataFrame, events: DataFrame, key: str, at: str,
                  *values: str) -> DataFrame:
    """`queries` with the `values` that the events of their `key` gave last before them.

    Each value is that of the event with the greatest `at` below the query's, apart from
    events where it is null; without any it is null. Queries without a key are left out.
    """
    asked = queries.filter(F.col(key).isNotNull()).select(
        key, at, F.struct(*queries.columns).alias("_query"))
    told = events.select(key, at, *[F.when(F.col(v).isNotNull(), F.struct(at, v)).alias(v)
                                    for v in values])
    rows = asked.unionByName(told, allowMissingColumns=True).withColumn("_stretch", _stretch(at))
    near = Window.partitionBy(key, "_stretch").orderBy(at).rangeBetween(
        Window.unboundedPreceding, -1)
    far = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(key, "_stretch").agg(*[F.max(v).alias(v) for v in values]).select(
        key, "_stretch", *[F.max(v).over(far).alias(f"_{v}") for v in values])
    found = rows.select(key, "_stretch", "_query", *[F.max(v).over(near).alias(v) for v in values])
    return (found.filter("_query is not null").join(ends, [key, "_stretch"])
            .select("_query.*", *[F.coalesce(v, f"_{v}")[v].alias(v) for v in values]))


def rank_positions(df: DataFrame, at: str, out: str, *groups: str) -> DataFrame:
    """Adds `out` = 1, 2, … in the order of `at`, which no two rows share, within each group."""
    df = df.withColumn("_stretch", _stretch(at))
    before = Window.partitionBy(*groups).orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    first = df.groupBy(*groups, "_stretch").agg(F.count(F.lit(1)).alias("_n")).select(
        *groups, "_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(*groups, "_stretch").orderBy(at)
    return (df.join(first, [*groups, "_stretch"])
            .withColumn(out, (F.col("_first") + F.row_number().over(within)).cast("bigint"))
            .drop("_stretch", "_first"))
