"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola.plans.common import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: `node, component`.

    `links` has columns `a` and `b`. In each round every node takes the smallest label
    among its neighbours, then its label's label, so that long chains shrink by halves.
    The rounds go on until no label changes. Every round is stored in the shared
    checkpoint folder, so a lost executor costs no more than one round.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both = cut_lineage(both.union(both.select("a", "a")).distinct())
    labels = both.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("label"),
                                  F.min(F.when(F.col("a") == F.col("b"), F.col("component")))
                                  .alias("before")))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        new = cut_lineage(near.join(jump, "label").select(
            F.col("a").alias("node"), F.least("label", "further").alias("component"), "before"))
        labels = new.drop("before")
        if not new.filter("component <> before").take(1):
            return labels
