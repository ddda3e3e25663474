"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes `(spark, docs, path)`, where `path` is the folder of tables, and works on
all rows that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tavola.llm import exact_dedup, language, near_dedup, packing, quality_rules
from tavola.llm.jobs import trusted_documents
from tavola.sources.storage import scratch_path


def keep_readable(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    ratios = quality_rules.fit(docs, trusted_documents(spark, path))
    verdict = quality_rules.apply_rules(docs, ratios)
    return verdict.filter("kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drops documents without a clear language."""
    labelled = language.identify(docs, language.fit(docs))
    return labelled.filter((F.col("lang_pred") != language.UNKNOWN)
                           & (F.col("score") >= language.CLEAR_SCORE)).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keeps one document of those with an equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return near_dedup.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Places every document in training sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_readable),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Applies all stages to the table `documents` of `path` and returns the packed pieces.

    Every stage's result is written to the cluster's shared folder and read from there by
    the next one.
    """
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        stored = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, path).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
