"""Deleting rows by id under the declared reference actions.

For a parent table and a set of ids: an id that no row holds is `not_found`; an
id still referenced through a `restrict` reference is `restricted` and nothing
changes for it; otherwise the row is deleted, children on `cascade` references
are deleted with it and children on `set_null` references lose the reference.
Each step is a semi- or anti-join on the reference column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tavola import schema as S
from tavola.plans.common import Change
from tavola.sources.tables import Tables


def _refs(parent: str, action: str) -> list[tuple[str, str]]:
    return [(c, col) for c, col, p, a in S.FOREIGN_KEYS if p == parent and a == action]


def delete_rows(t: Tables, table: str, ids: DataFrame) -> Change:
    """Delete rows of `table` whose id is in `ids` (column `id`)."""
    cmds = ids.select("id").distinct()
    parent = t.get(table).select("id").distinct().withColumn("found", F.lit(True))
    j = cmds.join(parent, "id", "left")
    restricted = None
    for child, col in _refs(table, "restrict"):
        hit = (t.get(child).select(F.col(col).alias("id")).distinct()
               .join(cmds, "id", "left_semi"))
        restricted = hit if restricted is None else restricted.unionByName(hit)
    if restricted is not None:
        j = j.join(restricted.distinct().withColumn("restricted", F.lit(True)), "id", "left")
    else:
        j = j.withColumn("restricted", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("found").isNull(), "not_found")
              .when(F.col("restricted").isNotNull(), "restricted"))
    out = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    gone = out.filter("accepted").select("id")
    changed: dict[str, DataFrame] = {table: t.get(table).join(gone, "id", "left_anti")}
    counts = []
    for child, col in _refs(table, "cascade"):
        doomed = gone.withColumnRenamed("id", col)
        changed[child] = t.get(child).join(doomed, col, "left_anti")
        counts.append(t.get(child).join(doomed, col).groupBy(F.col(col).alias("id"))
                      .agg(F.count(F.lit(1)).alias("cascaded")))
    nulled = []
    for child, col in _refs(table, "set_null"):
        doomed = gone.withColumnRenamed("id", col).withColumn("_gone", F.lit(True))
        base = changed.get(child, t.get(child))
        changed[child] = (base.join(doomed, col, "left")
                          .withColumn(col, F.when(F.col("_gone").isNull(), F.col(col)))
                          .drop("_gone").select(*t.get(child).columns))
        nulled.append(t.get(child).join(gone.withColumnRenamed("id", col), col)
                      .groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("nulled")))
    result = out
    for extra, name in ((counts, "cascaded"), (nulled, "nulled")):
        if extra:
            summed = reduce(lambda a, b: a.unionByName(b), extra).groupBy("id").agg(
                F.sum(name).alias(name))
            result = result.join(summed, "id", "left")
        else:
            result = result.withColumn(name, F.lit(0))
    outcomes = result.select(
        F.lit(table).alias("table_name"), "id", "accepted", "reason",
        F.when(F.col("accepted"), F.coalesce(F.col("cascaded"), F.lit(0))).otherwise(0)
        .cast("bigint").alias("cascaded"),
        F.when(F.col("accepted"), F.coalesce(F.col("nulled"), F.lit(0))).otherwise(0)
        .cast("bigint").alias("nulled"))
    return Change(t.replace(**changed), outcomes)
