"""Shards in which every source has the share that it has in the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola.llm.columns import unused
from tavola.llm.ranking import buckets_for, rank_in_groups


def interleave(docs: DataFrame, shards: int = 16, source: str = "source", key: str = "doc_id",
               seed: int = 17) -> DataFrame:
    """Deals all rows to `shards` shards by proportional stratified interleaving.

    The rows of each source are put into a seeded random order. A row's rank there,
    divided by the number of rows of its source, says where it belongs in the whole;
    rows are sorted by that fraction and cut into runs of equal length. A shard so
    holds each source's share to within a row or two, and shards differ by at most
    one row. Within a shard, `slot` counts from 0 in the interleaved order, so any
    stretch of a shard has the same mixture too.

    Returns the rows with `shard` (int) and `slot` (long); columns of these names are
    replaced. Rows without a source form a source of their own. Rows that are equal in
    all columns are dealt like any others. An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.count()
    buckets = buckets_for(docs, rows)
    stratum, mix, rank, size, at, tie = unused(docs, "stratum", "mix", "rank", "size", "at", "tie")
    unit = lambda h: F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))
    dealt = (docs
             .withColumn(stratum, F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")),
                                             F.lit("")))
             .withColumn(tie, F.xxhash64(F.lit(seed), *docs.columns))
             .withColumn(mix, unit(F.xxhash64(F.lit(seed), F.col(key)))))
    dealt = rank_in_groups(dealt, [stratum], mix, [key, tie], buckets, rank, size)
    dealt = dealt.withColumn(at, (F.col(rank) + 0.5) / F.col(size)).drop(rank, size, mix)
    everything = unused(dealt, "everything")[0]
    dealt = rank_in_groups(dealt.withColumn(everything, F.lit(0)), [everything], at,
                           [stratum, key, tie], buckets, rank, size)
    n = max(rows, 1)
    shard = F.expr(f"`{rank}` * {shards} div {n}")
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return (dealt.withColumn("shard", shard)
            .withColumn("slot", F.col(rank) - first)
            .withColumn("shard", F.col("shard").cast("int"))
            .select(*docs.columns, "shard", "slot"))
