"""Stabbing-max over integer intervals, as joins and aggregates.

Given intervals [start, end) on an integer axis, each carrying a value and a
group key, find for each query point the largest value among the intervals of
its group that contain it. Each interval is cut into its canonical dyadic
blocks (at most two per level, as in a segment tree) and the maximum is
aggregated per (key, level, block); a query looks up the one block containing
it on every level. The work is O((intervals + queries) * levels) and no group
is ever gathered into one task, however many intervals a key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _levels(n_levels: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n_levels)))


def interval_blocks(intervals: DataFrame, key: str, start: str, end: str, value: str,
                    n_levels: int) -> DataFrame:
    """`key, level, block, value`: the canonical dyadic blocks of each interval."""
    lv = intervals.select(F.col(key), F.col(start).alias("_a"), F.col(end).alias("_b"),
                          F.col(value), _levels(n_levels).alias("level"))
    cands = lv.select(
        key, value, "level",
        F.expr("explode(array_distinct(array(shiftright(_a + shiftleft(1L, level) - 1, level), "
               "shiftright(_b, level) - 1)))").alias("block"),
        F.expr("shiftright(_a + shiftleft(1L, level) - 1, level)").alias("lo"),
        F.expr("shiftright(_b, level) - 1").alias("hi"),
        F.expr("shiftright(_a + shiftleft(1L, level + 1) - 1, level + 1)").alias("plo"),
        F.expr("shiftright(_b, level + 1) - 1").alias("phi"))
    parent = F.expr("shiftright(block, 1)")
    inside = (F.col("block") >= F.col("lo")) & (F.col("block") <= F.col("hi"))
    parent_inside = (parent >= F.col("plo")) & (parent <= F.col("phi"))
    return (cands.filter(inside & ~parent_inside)
            .groupBy(key, "level", "block").agg(F.max(value).alias(value)))


def stabbing_max(intervals: DataFrame, queries: DataFrame, key: str, start: str, end: str,
                 value: str, point: str, qid: str, n_levels: int) -> DataFrame:
    """`queries` (unique on `qid`) with `value`: the max over the intervals of the same
    key containing `point`; null when none does.

    Points and interval ends must lie in [0, 2**n_levels).
    """
    blocks = interval_blocks(intervals, key, start, end, value, n_levels)
    probes = queries.select(qid, key, point, _levels(n_levels).alias("level")).withColumn(
        "block", F.expr(f"shiftright({point}, level)"))
    best = (probes.join(blocks, [key, "level", "block"])
            .groupBy(qid).agg(F.max(value).alias(value)))
    return queries.join(best, qid, "left")
