"""Quality rules: does a text read like trusted texts, or only like the raw corpus?

Two multinomial models over hashed one- and two-token n-grams are counted, one from
trusted texts and one from the whole corpus. A text's score is the mean, over its
n-grams, of the logarithm of the trusted probability over the raw one. A few fixed
measures (length, symbols, repeated lines and passages) come with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tavola.llm.columns import unused
from tavola.llm.text_batch import SPACE, Spans, TextBatch, chunks, mix, windows

#: Buckets of hashed n-grams. Bounds what the driver and each task hold of a model.
BUCKETS = 1 << 14
#: Up to so many identifiers of trusted texts are sent to all tasks, so that nothing else has
#: to be moved. With more, the n-gram counts of each text are moved to meet them.
SENT_IDS = 1_000_000
#: Texts with a lower score are rejected.
THRESHOLD = -0.25
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Tokens: runs of letters, digits and non-ASCII bytes (1), or of other visible signs (2).
_TOKEN_KIND = np.full(256, 2, np.uint8)
_TOKEN_KIND[[i for i in range(256) if i > 127 or chr(i).isalnum()]] = 1
_TOKEN_KIND[SPACE] = 0

MEASURES = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("score", T.DoubleType())])


def _ngrams(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every token and every pair of neighbouring tokens."""
    tokens = batch.runs(_TOKEN_KIND[batch.bytes])
    one = batch.hashes(tokens)
    two, first = windows(one, tokens.text, 2)
    bucket = np.concatenate([one, two]) & np.uint64(BUCKETS - 1)
    return bucket.astype(np.int64), np.concatenate([tokens.text, tokens.text[first]])


def _count(batches):
    """Per task: the number of n-grams in each bucket, in trusted and in all texts."""
    all_texts, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for record in batches:
        flags, done = record.column(1).to_numpy(zero_copy_only=False), 0
        for texts in chunks(record.column(0)):
            bucket, text = _ngrams(TextBatch(texts, lower=True))
            all_texts += np.bincount(bucket, minlength=BUCKETS)
            good = flags[done:done + len(texts)].astype(bool)
            trusted += np.bincount(bucket[good[text]], minlength=BUCKETS)
            done += len(texts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS)), pa.array(trusted), pa.array(all_texts)],
        names=["bucket", "trusted", "raw"])


@F.arrow_udf(T.BinaryType())
def _buckets(texts: pa.Array) -> pa.Array:
    """The bucket of every n-gram of each text, in order, as 16-bit numbers."""
    out = []
    for part in chunks(texts):
        bucket, text = _ngrams(TextBatch(part, lower=True))
        order = np.lexsort((bucket, text))
        ends = np.cumsum(np.bincount(text, minlength=len(part)))[:-1]
        out += [x.tobytes() for x in np.split(bucket[order].astype(np.uint16), ends)]
    return pa.array(out, pa.binary())


def _add_up(batches):
    """Per task: the number of n-grams in each bucket, from what `_buckets` made."""
    total = np.zeros(BUCKETS, np.int64)
    for record in batches:
        for buckets in record.column(0):
            total += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)],
                                     names=["bucket", "trusted"])


def fit(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
        sent_ids: int = SENT_IDS) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket, from all rows of `docs`.

    `trusted` names the trusted texts by `key`; all of them count. `sent_ids` only decides
    how they are found. Returns one number per bucket. Without trusted texts or without any
    text all ratios are 0, and every text scores 0.
    """
    flag = unused(docs, "trusted")[0]
    ids = trusted.select(key).distinct()
    few = ids.limit(sent_ids + 1).count() <= sent_ids
    value = F.col(text).cast("string")
    if few:
        rows = docs.select(key, text).join(
            F.broadcast(ids.withColumn(flag, F.lit(True))), key, "left").select(
            value, F.coalesce(flag, F.lit(False)))
    else:
        rows = docs.select(value, F.lit(False))
    sums = (rows.mapInArrow(_count, "bucket long, trusted long, raw long")
            .groupBy("bucket").agg(F.sum("trusted"), F.sum("raw")))
    counts = np.zeros((2, BUCKETS))
    for row in sums.collect():
        counts[:, row[0]] = row[1:]
    if not few:
        # Not deterministic for Spark, so that it doesn't move the texts and count afterwards.
        counted = docs.select(key, _buckets.asNondeterministic()(value).alias("buckets"))
        found = (counted.join(ids, key, "left_semi")
                 .select("buckets").mapInArrow(_add_up, "bucket long, trusted long"))
        for bucket, n in found.groupBy("bucket").agg(F.sum("trusted")).collect():
            counts[0, bucket] = n
    if not counts[0].sum():
        return np.zeros(BUCKETS)
    # Half a count for each bucket keeps unseen n-grams finite.
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    return np.log(share[0] / share[1])


def repeated_words(batch: TextBatch, words: Spans) -> np.ndarray:
    """Whether each word lies in a window of words that its text has twice or more."""
    hashes = batch.hashes(words)
    grams, first = windows(hashes, words.text, REPEAT_WINDOW)
    grams = mix(grams ^ mix(words.text[first].astype(np.uint64)))
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    again = np.zeros(len(grams), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + REPEAT_WINDOW, -1)
    return np.cumsum(cover[:-1]) > 0


def _duplicate_lines(batch: TextBatch) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    lines = batch.lines()
    visible = np.concatenate([[0], np.cumsum(~SPACE[batch.bytes])])
    full = visible[lines.end] > visible[lines.start]
    text = lines.text[full]
    keys = mix(batch.hashes(lines)[full] ^ mix(text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=batch.n) - np.bincount(text[first], minlength=batch.n)


def measure_batch(texts: pa.Array, ratios: np.ndarray) -> pa.StructArray:
    """The fields of `MEASURES` for each text."""
    parts = []
    for part in chunks(texts):
        batch = TextBatch(part)
        words = batch.words()
        per_byte = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(np.stack([
            ~SPACE[batch.bytes] & ((batch.bytes & 0xC0) != 0x80), SYMBOLS[batch.bytes]]),
            axis=1)], axis=1)
        chars, symbols = per_byte[:, batch.at[1:]] - per_byte[:, batch.at[:-1]]
        bucket, text = _ngrams(TextBatch(part, lower=True))
        total = np.bincount(text, ratios[bucket], minlength=batch.n)
        score = total / np.maximum(np.bincount(text, minlength=batch.n), 1)
        again = np.bincount(words.text[repeated_words(batch, words)], minlength=batch.n)
        parts.append([words.per_text(batch.n), chars, symbols, _duplicate_lines(batch), again,
                      score])
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * len(MEASURES)
    return pa.StructArray.from_arrays(
        [pa.array(c, pa.float64() if f.dataType == T.DoubleType() else pa.int64())
         for c, f in zip(columns, MEASURES)], names=MEASURES.names)


def apply_rules(docs: DataFrame, ratios: np.ndarray, text: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """Adds the measures, `base_failed` and `kept` to every row.

    A text fails the fixed rules if it has under 20 words, or if over 30 % of its words
    lie in passages of 8 words that it repeats. Others are kept if their score reaches
    `threshold`. Null and empty texts have no words and fail. Columns named like the new
    ones are replaced.
    """
    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        return measure_batch(texts, ratios)

    new = [*MEASURES.names, "base_failed", "kept"]
    docs = docs.drop(*new)
    m = unused(docs, "measures")[0]
    rated = docs.withColumn(m, measures.asNondeterministic()(F.col(text).cast("string")))
    failed = ((F.col(f"{m}.n_words") < MIN_WORDS)
              | (100 * F.col(f"{m}.n_repeat_words")
                 > MAX_REPEATED_PERCENT * F.col(f"{m}.n_words")))
    return rated.select(*docs.columns, f"{m}.*", failed.alias("base_failed"),
                        (~failed & (F.col(f"{m}.score") >= threshold)).alias("kept"))
