"""Small helpers for tables whose columns are not known beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def unused(df: DataFrame, *names: str) -> list[str]:
    """`names`, each with underscores in front until `df` has no such column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
        taken.add(name.lower())
    return out


def text_or_empty(col: str) -> Column:
    """The text column `col` with null read as the empty text."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))
