"""Removes boilerplate: lines that many different sites have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tavola.llm.columns import text_or_empty, unused

SITES = 10
#: Sketches of 2**12 buckets are off by 1.6 % as a rule, and by over 10 % never in practice.
SKETCH_BITS = 12
DOUBT = 0.1


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      sites: int = SITES) -> DataFrame:
    """Keys (`line`) of lines that stand on at least `sites` different sites.

    Every task fills a HyperLogLog sketch of each line's sites straight from its lines, and
    the sketches merge by aggregation, however common a line is. They decide all lines but
    those with an estimate near the number, whose distinct sites are counted exactly. Blank
    lines and rows without a site don't count.
    """
    lines = (docs.select(F.col(site).cast("string").alias("site"),
                         F.explode(F.split(text_or_empty(text), "\n")).alias("text"))
             .filter(F.col("site").isNotNull() & (F.trim("text") != ""))
             .select("site", _line_key(F.col("text")).alias("line")))
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("estimate"))
    sure = sketched.filter(F.col("estimate") > sites * (1 + DOUBT)).select("line")
    near = sketched.filter(F.col("estimate").between(sites * (1 - DOUBT), sites * (1 + DOUBT)))
    # One row per line and site from each task, so that a common line is never moved whole.
    exact = (lines.groupBy("line", "site").agg(F.count(F.lit(1)).alias("n"))
             .join(near.select("line"), "line", "left_semi").groupBy("line")
             .agg(F.count("site").alias("n")).filter(F.col("n") >= sites).select("line"))
    return sure.union(exact)


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", site: str = "source",
                       text: str = "text", sites: int = SITES) -> DataFrame:
    """All rows with boilerplate lines taken out of `text`, and their number `lines_removed`.

    Other lines keep their order and spelling. A null text stays null. Rows that repeat a
    key are cleaned each. A column named `lines_removed` is replaced.
    """
    docs = docs.drop("lines_removed")
    owner, found = unused(docs, "owner", "found")
    lines = docs.select(F.col(key).alias(owner), F.explode(F.transform(
        F.split(text_or_empty(text), "\n"), _line_key)).alias("line"))
    found_in = (lines.join(boilerplate_lines(docs, site, text, sites), "line", "left_semi")
                .groupBy(owner).agg(F.collect_set("line").alias(found)))
    before = F.split(F.col(text), "\n")
    after = F.filter(before, lambda x: ~F.array_contains(F.col(found), _line_key(x)))
    changed = F.col(found).isNotNull() & F.col(text).isNotNull()
    return (docs.join(found_in, docs[key].eqNullSafe(found_in[owner]), "left")
            .select(*[docs[c] for c in docs.columns if c != text],
                    F.when(changed, F.array_join(after, "\n")).otherwise(docs[text]).alias(text),
                    F.when(changed, F.size(before) - F.size(after)).otherwise(0)
                    .alias("lines_removed"))
            .select(*docs.columns, "lines_removed"))
