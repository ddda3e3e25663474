"""A copy of the tables without guest contacts, for people outside the service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tavola import schema as S
from tavola.functions.json_fields import json_string, with_parsed
from tavola.functions.text import clean_text
from tavola.sources.storage import write_version
from tavola.sources.tables import Tables

#: Contact fields with the length of their replacements, which fit the declared columns.
CONTACTS = {"name": 40, "phone": S.LENGTH_LIMITS["customers"]["phone"], "email": 40}


def replacement(value: Column, field: str, secret: str) -> Column:
    """What stands for a contact value in the copy; null if cleaning leaves nothing of it.

    Equal cleaned values of a field get the same replacement. Without the secret nobody can
    tell whether a guessed value belongs to it.
    """
    cleaned = clean_text(value)
    if field != "phone":
        cleaned = F.lower(cleaned)
    inner = F.sha2(F.concat(F.lit(f"{secret}:{field}:"), cleaned), 256)
    return F.substring(F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256), 1, CONTACTS[field])


def _safe_guests(guests: DataFrame, secret: str) -> DataFrame:
    return guests.withColumns({f: replacement(F.col(f), f, secret) for f in CONTACTS})


def _safe_requests(log: DataFrame, secret: str) -> DataFrame:
    """The request log with replaced contacts and without notes in its bodies.

    A body that isn't a JSON object becomes null. Of a key that a body repeats, only the last
    value is kept, so that no earlier one slips through.
    """
    new = {f"customer_{f}": replacement(json_string(F.col("v"), f"$.customer_{f}"), f, secret)
           for f in CONTACTS} | {"notes": F.lit(None).cast("string")}
    parsed = with_parsed(log, "body", "v").withColumns(new)

    def safe(key: Column, value: Column) -> Column:
        for name in new:
            value = F.when(key == name, F.col(name).cast("variant")).otherwise(value)
        return value

    fields = F.try_variant_get("v", "$", "map<string,variant>")
    return parsed.withColumn("body", F.to_json(F.transform_values(fields, safe))).select(*log.columns)


def share_safe_copy(t: Tables, guest_snapshot: DataFrame, secret: str, target: str) -> DataFrame:
    """Stores a copy of all tables that outsiders may see as a new version of `target`.

    Names, phones and emails of guests are replaced everywhere, so that records of one guest
    still belong together; notes are emptied. A copy with another secret can't be linked to
    this one. The secret is part of the query plan: hide it from Spark's logs with
    `spark.sql.redaction.string.regex`.

    Returns the stored replacements: `source, id, name, phone, email` per row of the guest
    tables and per distinct request with a readable body.
    """
    frames = {n: t.get(n) for n in S.ALL_TABLES} | {
        "customers": _safe_guests(t.customers, secret),
        "guest_snapshot": _safe_guests(guest_snapshot, secret),
        "api_requests": _safe_requests(t.api_requests, secret)}
    for name in ("dine_orders", "reservations"):
        frames[name] = frames[name].withColumn("notes", F.lit(None).cast("string"))
    folder = write_version(t.spark, target, frames)

    stored = lambda name: t.spark.read.parquet(f"{folder}/{name}.parquet")
    requests = stored("api_requests").filter("body is not null").dropDuplicates(["seq"]).select(
        F.lit("api_requests").alias("source"), F.col("seq").alias("id"),
        *[F.get_json_object("body", f"$.customer_{f}").alias(f) for f in CONTACTS])
    for name in ("customers", "guest_snapshot"):
        requests = requests.unionByName(stored(name).select(F.lit(name).alias("source"), "id", *CONTACTS))
    return requests
