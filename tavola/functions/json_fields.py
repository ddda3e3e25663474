"""Typed reads of fields in JSON request bodies.

Bodies are parsed once into Spark's VARIANT type (`try_parse_json`), which keeps
each value's JSON type. A field is then read only when its JSON type fits: a
string field must be a JSON string, a boolean a JSON boolean, and a number a
JSON number or a numeric string. Everything runs as built-in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Keeps 18 decimals and all bigint values; larger numbers count as the largest.
NUMBER = "decimal(38,18)"
LARGEST = "99999999999999999999"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds `name`, the VARIANT of the text; null when the text is not one whole JSON value.

    Spark's parser stops behind the first value and overlooks what follows. The text is
    therefore read as the first entry of a list that its own hash must end.
    """
    mark = F.xxhash64(text)
    closed = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    # A column of its own, so that the text is parsed once for the three reads below.
    df = df.withColumn(name, F.try_parse_json(closed))
    whole = ((F.size(F.try_variant_get(name, "$", "array<variant>")) == 2)
             & (F.try_variant_get(name, "$[1]", "bigint") == mark))
    return df.withColumn(name, F.when(whole, F.try_variant_get(name, "$[0]", "variant")))


def json_type(v: Column, path: str = "$") -> Column:
    """JSON type of a field: STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<..>,
    ARRAY<..>, VOID for a JSON null, and null when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT<"), F.lit(False))


def json_string(v: Column, path: str) -> Column:
    """The field when it is a JSON string, exactly as sent; else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_bool(v: Column, path: str) -> Column:
    """The field when it is a JSON boolean; else null."""
    return F.when(json_type(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def json_number(v: Column, path: str) -> Column:
    """The field as a decimal when it is a JSON number or a numeric string; else null."""
    return typed_number(v, json_type(v, path), path)


def typed_number(v: Column, t: Column, path: str = "$") -> Column:
    """`json_number` of a field whose JSON type `t` is already known."""
    numeric = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    largest = F.lit(LARGEST).cast(NUMBER)
    beyond = F.when(F.try_variant_get(v, path, "double") > 0, largest).otherwise(-largest)
    return (F.when(numeric, F.coalesce(F.try_variant_get(v, path, NUMBER), beyond))
            .when(t == "STRING", F.try_variant_get(v, path, "string").try_cast(NUMBER)))


def above_zero(v: Column, path: str) -> Column:
    """Whether the field is a finite number above 0, however large or small; numbers may
    come as text."""
    t, text = json_type(v, path), F.try_variant_get(v, path, "string")
    value = (F.when(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, path, "double"))
             .when((t == "STRING") & text.rlike(_NUMERIC_TEXT), text.try_cast("double")))
    return F.coalesce((value > 0) & (value < float("inf")), F.lit(False))


def whole_number(n: Column) -> Column:
    """`n` as bigint when it has no fraction; else null."""
    return F.when(n == F.floor(n), n.try_cast("bigint"))


def json_whole(v: Column, path: str) -> Column:
    """The field as bigint when it is a whole JSON number or whole numeric string."""
    return whole_number(json_number(v, path))


def positive_whole(v: Column, path: str) -> Column:
    """The field as bigint when it is a whole number above 0; else null."""
    w = json_whole(v, path)
    return F.when(w > 0, w)
