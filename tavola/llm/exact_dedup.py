"""Exact duplicates: equal texts are found by merging runs of digests in rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tavola.llm.columns import text_or_empty, unused

RUNS = 64
FAN_IN = 8


def _run(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(RUNS)).cast("int")


def _digest(text: str) -> Column:
    return F.sha2(text_or_empty(text), 256)


def _check(text: str) -> Column:
    """A second fingerprint, independent of the digest: texts count as equal if both agree."""
    return F.xxhash64(text_or_empty(text), F.octet_length(text_or_empty(text)))


def text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                keep: str = "largest") -> DataFrame:
    """One row per distinct text: `digest, verified, keep_id, group_size`.

    Rows are dealt to runs, and each run is reduced to one row per text. In each
    further round, `FAN_IN` neighbouring runs are merged into one, until one run is
    left. A text that many rows share is thus reduced in every task and every round,
    and never gathers in one place. Each round keeps the largest (or smallest)
    identifier and the number of rows; texts are merged only if two independent
    fingerprints agree.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    runs = docs.select(
        _digest(text).alias("digest"), _check(text).alias("verified"),
        _run(key).alias("run"),
        F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    n = RUNS
    while True:
        runs = (runs.groupBy("digest", "verified", "run")
                .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        if n == 1:
            return runs.drop("run")
        n = -(-n // FAN_IN)
        runs = runs.withColumn("run", F.expr(f"run div {FAN_IN}").cast("int"))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                keep: str = "largest") -> DataFrame:
    """Every row with `digest`, `keep_id`, `group_size` and `kept` of its text.

    `kept` is true for the row whose identifier the group keeps. Null texts count as
    empty texts. Rows that repeat an identifier and its text are all marked alike.
    Rows without an identifier are kept only where no row of the group has one.
    Columns named like the new ones are replaced.
    """
    docs = docs.drop("digest", "keep_id", "group_size", "kept")
    digest, verified, run = unused(docs, "digest", "verified", "run")
    rows = (docs.withColumn(digest, _digest(text)).withColumn(verified, _check(text))
            .withColumn(run, _run(key)))
    groups = (text_groups(docs, key, text, keep)
              .withColumnsRenamed({"digest": digest, "verified": verified}))
    # The result goes back to the runs first, so that the copies of a text stay spread out.
    by_run = rows.select(digest, verified, run).distinct().join(groups, [digest, verified])
    return (rows.join(by_run, [digest, verified, run])
            .withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
            .select(*docs.columns, F.col(digest).alias("digest"), "keep_id", "group_size", "kept"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                keep: str = "largest") -> DataFrame:
    """The rows of `docs` that stay, one for each distinct text, with their columns.

    Rows meet their group by text and identifier together, so the copies of one text
    are spread over all tasks. Of rows that repeat an identifier and its text, one stays.
    """
    digest, verified, keep_id = unused(docs, "digest", "verified", "keep_id")
    groups = text_groups(docs, key, text, keep).select(
        F.col("digest").alias(digest), F.col("verified").alias(verified),
        F.col("keep_id").alias(keep_id))
    rows = docs.withColumn(digest, _digest(text)).withColumn(verified, _check(text))
    kept = rows.join(groups, (rows[digest] == groups[digest])
                     & (rows[verified] == groups[verified])
                     & rows[key].eqNullSafe(groups[keep_id]), "left_semi")
    return kept.dropDuplicates([digest, verified, key]).select(*docs.columns)
