"""Loading the stored tables with their declared schema.

`load_tables` never casts silently: a stored column that is missing or has another
type than declared raises `SchemaMismatch`. Only the footer of each Parquet file is
read here; the scans themselves stay lazy so Catalyst can prune columns and push
filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tavola import schema as S


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def pin_settings(spark: SparkSession) -> None:
    """Dates and times are computed in UTC; of a key that a request body repeats, the last counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


FORMATS = ("parquet", "orc", "json", "avro")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               folders: list[str] | None = None) -> DataFrame:
    """Read one stored table, from several folders if given, and check its declared schema.

    Self-describing formats are read with their own schema and checked;
    `json` is read with the declared schema (it carries no types of its own).
    """
    declared = S.SCHEMAS[name]
    if fmt == "json":
        return spark.read.schema(declared).json(f"{path}/{name}.json")
    df = spark.read.format(fmt).load(folders or f"{path}/{name}.{fmt}")
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([f.name for f in declared.fields])


@dataclass
class Tables:
    """The stored tables of one snapshot, read lazily and schema-checked on first use.

    `folders` names the folders of tables that are not in one folder under `path`. `added`
    holds the rows that were appended to a stored table, so that only these need storing.
    """

    spark: SparkSession
    path: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    fmt: str = "parquet"
    folders: dict[str, list[str]] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)
    replaced: frozenset[str] = frozenset()

    def __getattr__(self, name: str) -> DataFrame:
        if name in S.SCHEMAS:
            own = self.__dict__
            if name not in own["frames"]:
                if own.get("path") is None and name not in own["folders"]:
                    raise KeyError(f"table {name} is not part of this bundle")
                own["frames"][name] = read_table(self.spark, own["path"], name, own["fmt"],
                                                 own["folders"].get(name))
            return own["frames"][name]
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **changed: DataFrame) -> "Tables":
        """A new bundle with some tables replaced and the rest shared."""
        frames = {n: self.get(n) for n in S.ALL_TABLES if n not in changed and self._has(n)}
        frames.update(changed)
        return Tables(self.spark, self.path, frames, self.fmt, self.folders,
                      {n: df for n, df in self.added.items() if n not in changed},
                      self.replaced | frozenset(changed))

    def append(self, **rows: DataFrame) -> "Tables":
        """A new bundle with rows added to some tables."""
        after = self.replace(**{n: self.get(n).unionByName(df) for n, df in rows.items()})
        after.replaced = self.replaced
        after.added = self.added | {
            n: self.added[n].unionByName(df) if n in self.added else df for n, df in rows.items()}
        return after

    def stored_in(self, name: str) -> list[str] | None:
        """Folders with a table's rows apart from `added` ones; None if it was replaced or is
        not stored in Parquet."""
        if name in self.replaced or self.fmt != "parquet":
            return None
        return self.folders.get(name) or (self.path and [f"{self.path}/{name}.parquet"])

    def _has(self, name: str) -> bool:
        return name in self.frames or name in self.folders or self.path is not None


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Bundle of the stored tables under `path`: one `<name>.<fmt>` file or folder per
    table, in Parquet by default (or ORC, Avro when its package is present, JSON)."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt}; use one of {FORMATS}")
    pin_settings(spark)
    return Tables(spark, path, fmt=fmt)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Bundle of in-memory DataFrames, for callers that build tables themselves."""
    pin_settings(spark)
    return Tables(spark, None, dict(frames))
