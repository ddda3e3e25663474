"""Jobs over a folder of tables: each reads its whole table and returns a full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tavola.llm import (bpe, exact_dedup, language, line_dedup, near_dedup, neighbours, packing,
                        quality_model, quality_rules, search, sharding)
from tavola.llm.columns import text_or_empty
from tavola.sources.storage import scratch_path


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def shard_documents(spark: SparkSession, path: str) -> DataFrame:
    """The shard and slot of every document, in 16 shards of equal row counts."""
    dealt = sharding.interleave(_read(spark, path, "documents"), shards=16)
    return dealt.select(
        "doc_id", (F.octet_length(text_or_empty("text")) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def trusted_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents that reviewers marked as good and not toxic."""
    return _read(spark, path, "labels").filter("quality = 1 and toxic = 0").select("doc_id")


def rate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rule measures, language-model ratio and verdict for every document."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    ratios = quality_rules.fit(docs, trusted_documents(spark, path))
    return quality_rules.apply_rules(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def deduplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """For every document, the document that stays of those with an equal text."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def encode_documents(spark: SparkSession, path: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, path: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    return packing.pack(docs).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset")


def group_near_copies(spark: SparkSession, path: str) -> DataFrame:
    """For every document, the group of documents that it is linked to by a similarity of
    0.85 or more."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    return near_dedup.group_near_copies(docs, percent=85)


def identify_languages(spark: SparkSession, path: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = _read(spark, path, "documents")
    model = language.fit(docs.select("doc_id", "text", "lang").filter(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, path: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    model = quality_model.fit(docs, _read(spark, path, "labels").filter(~held_out()))
    return quality_model.rate(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def remove_boilerplate(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the lines that ten or more sources have in common."""
    docs = _read(spark, path, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs)


def search_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by a ranked search for its text.

    The index of all documents is stored in the shared folder first.
    """
    stored = scratch_path(spark, "search-index")
    search.build_index(_read(spark, path, "documents")).write.parquet(stored)
    found = search.search(spark.read.parquet(stored), _read(spark, path, "benchmark"), k=10)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def find_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = _read(spark, path, "embeddings")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
