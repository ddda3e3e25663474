"""Loading, writing, exporting and counting the stored tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from tavola import schema as S
from tavola.operators import integrity
from tavola.sources.storage import at_once, commits, stored_step, write_version
from tavola.sources.tables import Tables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(t: Tables, names: tuple[str, ...] = S.ALL_TABLES) -> DataFrame:
    """`table_name, column_count, row_count` of every table, read with its declared schema."""
    return _union_all([
        t.get(n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"),
                F.lit(len(S.SCHEMAS[n].fields)).cast("int").alias("column_count"), "row_count")
        for n in names])


def table_row_counts(t: Tables) -> DataFrame:
    """Distinct rows of each of the nine domain tables; an empty table gives 0."""
    return _union_all([
        t.get(n).distinct().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in S.DOMAIN_TABLES])


# Reference SQL: distinct rows per domain table.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM (SELECT DISTINCT * FROM {n}) d"
    for n in S.DOMAIN_TABLES)

# Reference SQL: declared column count and stored row count of the ten tables.
TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST({len(S.SCHEMAS[n].fields)} AS INTEGER) AS column_count, "
    f"COUNT(*) AS row_count FROM {n}" for n in S.ALL_TABLES)


# JSON export options: nulls kept, times as ISO 8601 in UTC.
_JSON_OPTIONS = {"ignoreNullFields": "false",
                 "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def dump_tables(t: Tables) -> DataFrame:
    """`table_name, id, row_json` for every distinct row of the nine domain tables."""
    return _union_all([
        t.get(n).distinct()
        .select(F.lit(n).alias("table_name"), F.col("id"),
                F.to_json(F.struct(*[F.col(c) for c in t.get(n).columns]), _JSON_OPTIONS)
                .alias("row_json"))
        for n in S.DOMAIN_TABLES])


# Fact tables are written sorted by their main time inside each file, so the
# Parquet row-group statistics let time-bounded reads skip most of the data
# while the stored columns stay exactly the declared ones.
SORT_KEYS = {
    "dine_orders": "created_at",
    "order_items": "created_at",
    "order_status_history": "changed_at",
    "payments": "paid_at",
    "reservations": "reservation_time",
}


def _sorted(name: str, df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(SORT_KEYS[name]) if name in SORT_KEYS else df


def write_tables(t: Tables, target: str, names: tuple[str, ...] = S.DOMAIN_TABLES,
                 version: str | None = None) -> str:
    """Store the tables as one new committed version of `target`; returns its folder."""
    return write_version(t.spark, target, {n: _sorted(n, t.get(n)) for n in names}, version)


def write_changes(before: Tables, after: Tables, target: str, version: str | None = None,
                  others: dict[str, DataFrame] | None = None) -> str:
    """Store what differs from `before` as a new version of `target`, with `others` beside it.

    Of tables that only grew, the new rows are written. Unchanged tables stay where they are
    stored; the version refers to them. Tables that are stored nowhere are left out if
    they did not change. `others` add to tables of the same name beside `after`, if any.
    """
    frames = dict(others or {})
    kept = {n: after.folders[n] for n in frames if n in after.folders}
    for n in S.DOMAIN_TABLES:
        folders = after.stored_in(n)
        if folders:
            kept[n] = folders
            if n in after.added:
                frames[n] = _sorted(n, after.added[n])
        elif after.frames.get(n) is not before.frames.get(n):
            frames[n] = _sorted(n, after.get(n))
    return write_version(after.spark, target, frames, version, kept)


def read_version(spark: SparkSession, commit: Row) -> Tables:
    """The tables of one commit, with declared columns and types."""
    return Tables(spark, folders={n: list(f) for n, f in commit["tables"].items()})


def read_written(spark: SparkSession, target: str) -> Tables:
    """The tables of the current version of `target`."""
    c = commits(spark, target)
    row = c.orderBy(F.desc("stamp")).first() if c is not None else None
    if row is None:
        raise FileNotFoundError(f"nothing committed under {target}")
    return read_version(spark, row)


def written_counts(spark: SparkSession, target: str,
                   names: tuple[str, ...] = S.DOMAIN_TABLES) -> DataFrame:
    """`table_name, rows_written` read back from the current version of `target`."""
    back = read_written(spark, target)
    return _union_all([
        back.get(n).agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(n).alias("table_name"), "rows_written") for n in names])


def split_rows(t: Tables, name: str) -> tuple[DataFrame, DataFrame]:
    """Distinct rows of a table that keep every check and reference, and those that don't,
    with the broken rules in `_rules`.

    References without a parent are found among the distinct keys alone; there are few of
    them as a rule, so that they can be sent to the rows. One array column collects every
    broken rule of a row. Only then are repeated rows dropped: each row is shuffled once,
    whatever the number of its references.
    """
    df = t.get(name)
    tagged, rules = df, integrity.constraint_rules(name)
    for child, col, parent, _ in S.FOREIGN_KEYS:
        if child == name:
            ids = t.get(parent).select(F.col("id").alias(col))
            orphans = stored_step(df.select(col).filter(F.col(col).isNotNull()).distinct()
                                  .join(ids, col, "left_anti"))
            tagged = tagged.join(orphans.withColumn(f"_orphan_{col}", F.lit(True)), col, "left")
            rules.append(F.when(F.col(f"_orphan_{col}"), F.lit(f"reference:{col}")))
    tagged = tagged.select(*df.columns, F.array_compact(F.array(*rules)).alias("_rules"))
    clean = tagged.filter(F.size("_rules") == 0).select(*df.columns).distinct()
    return clean, stored_step(tagged.filter(F.size("_rules") > 0).distinct())


def ingest_snapshot(t: Tables, target: str) -> DataFrame:
    """Deduplicate, quarantine rows breaking a check or reference, write clean tables.

    Broken rows go to a `quarantine` table (table_name, id, rule) in the same committed
    version of `target` as the clean tables. Returns per-table counts with
    rows_read = rows_repeated + rows_quarantined + rows_written.
    """
    frames, counts, quarantined = {}, [], []
    for n in S.DOMAIN_TABLES:
        t.get(n)  # read once, before the steps below share them
    split = at_once(t.spark, *[partial(split_rows, t, n) for n in S.DOMAIN_TABLES])
    for n, (frames[n], broken) in zip(S.DOMAIN_TABLES, split):
        quarantined.append(broken.select(F.lit(n).alias("table_name"), "id",
                                         F.explode("_rules").alias("rule")))
        counts.append(t.get(n).agg(F.count(F.lit(1)).alias("rows_read"))
                      .select(F.lit(n).alias("table_name"), "rows_read")
                      .crossJoin(broken.agg(F.count(F.lit(1)).alias("rows_quarantined"))))
    frames["quarantine"] = _union_all(quarantined)
    folder = write_version(t.spark, target, frames)
    back = Tables(t.spark, folder)
    written = _union_all([back.get(n).agg(F.count(F.lit(1)).alias("rows_written"))
                          .select(F.lit(n).alias("table_name"), "rows_written")
                          for n in S.DOMAIN_TABLES])
    return _union_all(counts).join(written, "table_name").select(
        "table_name", "rows_read",
        (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_written")).alias("rows_repeated"),
        "rows_quarantined", "rows_written")
