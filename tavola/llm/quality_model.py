"""A quality classifier that reads a text passage by passage.

Labels say only whether a whole text is good. The model encodes every passage, learns by
gated attention which passages decide, and scores their weighted mean (attention-based
multiple-instance learning).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tavola.llm.quality_rules import repeated_words
from tavola.llm.text_batch import TextBatch, chunks

#: Labelled texts that the model is fitted on, at most. Bounds what the driver holds.
TRAINING_TEXTS = 3000
GOOD_SCORE = 0.7
PASSAGE_WORDS = 64
BYTES = 256
FEATURES = BYTES + 4
HIDDEN = 24


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the number of passages of each text.

    Features are the share of each byte, of words that the text repeats in long stretches
    and of distinct words, the mean word length and the passage's length. A text without
    words has one passage without features.
    """
    batch = TextBatch(texts)
    words = batch.words()
    n = words.per_text(batch.n)
    count = np.maximum(-(-n // PASSAGE_WORDS), 1)
    first = np.cumsum(count) - count
    within = np.arange(len(words)) - np.repeat(np.cumsum(n) - n, n)
    passage = first[words.text] + within // PASSAGE_WORDS
    total = int(count.sum())
    size = np.maximum(np.bincount(passage, minlength=total), 1)
    length = words.end - words.start
    owner = np.repeat(passage, length)
    at = np.repeat(words.start - (np.cumsum(length) - length), length) + np.arange(len(owner))
    spelled = np.bincount(owner * BYTES + batch.bytes[at], minlength=total * BYTES)
    spelled = spelled.reshape(total, BYTES)
    letters = spelled.sum(axis=1)
    again = repeated_words(batch, words)
    pairs = np.unique(np.stack([passage.astype(np.uint64), batch.hashes(words)]), axis=1)
    distinct = np.bincount(pairs[0].astype(np.int64), minlength=total)
    return np.concatenate([
        np.sqrt(spelled / np.maximum(letters, 1)[:, None]),
        np.stack([np.bincount(passage, again, total) / size, distinct / size,
                  np.log1p(letters / size), np.bincount(passage, minlength=total)
                  / PASSAGE_WORDS], axis=1)], axis=1).astype(np.float32), count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model:
    """Passage encoder, gated attention and scorer."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        near = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.p = {"encode": near(FEATURES, HIDDEN), "encode0": np.zeros(HIDDEN),
                  "value": near(HIDDEN, HIDDEN), "gate": near(HIDDEN, HIDDEN),
                  "weigh": near(HIDDEN), "score": near(HIDDEN), "score0": np.zeros(1)}

    def run(self, x: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, dict]:
        """The score of each text, and what its slope needs."""
        p, first = self.p, np.cumsum(count) - count
        h = np.tanh(x @ p["encode"] + p["encode0"])
        v, g = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        a = (v * g) @ p["weigh"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), count))
        a /= np.repeat(np.add.reduceat(a, first), count)
        z = np.add.reduceat(a[:, None] * h, first)
        return _sigmoid(z @ p["score"] + p["score0"]), dict(h=h, v=v, g=g, a=a, z=z, first=first)

    def slopes(self, x: np.ndarray, count: np.ndarray, good: np.ndarray) -> dict:
        """How the mean logarithmic loss changes with each parameter."""
        p = self.p
        y, c = self.run(x, count)
        dy = (y - good) / len(good)
        dz = np.repeat(dy[:, None] * p["score"], count, axis=0)
        da = (dz * c["h"]).sum(axis=1)
        da = c["a"] * (da - np.repeat(np.add.reduceat(c["a"] * da, c["first"]), count))
        dv = da[:, None] * p["weigh"] * c["g"] * (1 - c["v"] ** 2)
        dg = da[:, None] * p["weigh"] * c["v"] * c["g"] * (1 - c["g"])
        dh = c["a"][:, None] * dz + dv @ p["value"].T + dg @ p["gate"].T
        dh *= 1 - c["h"] ** 2
        return {"encode": x.T @ dh, "encode0": dh.sum(axis=0), "value": c["h"].T @ dv,
                "gate": c["h"].T @ dg, "weigh": (c["v"] * c["g"]).T @ da,
                "score": c["z"].T @ dy, "score0": dy.sum(keepdims=True)}


def train(bags: list[np.ndarray], good: np.ndarray, steps: int = 700, bag_batch: int = 64,
          seed: int = 12) -> Model:
    """Fits a model to texts given by their passages' features (Adam, fixed seed)."""
    model, rng = Model(), np.random.default_rng(seed)
    if not len(bags):
        return model
    mean = {k: np.zeros_like(v) for k, v in model.p.items()}
    square = {k: np.zeros_like(v) for k, v in model.p.items()}
    for t in range(1, steps + 1):
        own = rng.choice(len(bags), min(bag_batch, len(bags)), replace=False)
        x = np.concatenate([bags[j] for j in own]).astype(np.float64)
        slopes = model.slopes(x, np.array([len(bags[j]) for j in own]), good[own])
        for k, s in slopes.items():
            mean[k] += 0.1 * (s - mean[k])
            square[k] += 0.001 * (s ** 2 - square[k])
            model.p[k] -= (0.01 * (mean[k] / (1 - 0.9 ** t))
                           / (np.sqrt(square[k] / (1 - 0.999 ** t)) + 1e-8))
    return model


@F.arrow_udf(T.BinaryType())
def _packed_passages(texts: pa.Array) -> pa.Array:
    out = []
    for part in chunks(texts):
        x, count = passages(part)
        ends = np.cumsum(count)
        out += [x[e - n:e].astype(np.float16).tobytes() for e, n in zip(ends, count)]
    return pa.array(out, pa.binary())


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS, key: str = "doc_id",
        text: str = "text", label: str = "quality") -> Model:
    """Fits a model on `limit` labelled texts, chosen by a hash of the key.

    Passages are encoded as features by the tasks; the driver trains on these.
    """
    chosen = (labels.filter(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("good"))
              .orderBy(F.xxhash64(F.lit(4), key), key).limit(limit))
    rows = (docs.select(key, F.col(text).cast("string").alias("text"))
            .join(F.broadcast(chosen), key)
            .select(key, "good", _packed_passages("text").alias("x")).orderBy(key).collect())
    bags = [np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES) for r in rows]
    return train(bags, np.array([float(r["good"]) for r in rows]))


def rate(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds `score` (0 to 1, higher is better) and `predicted` (1 from 0.7 on) to every row.

    Null and empty texts are scored as a text without words. Columns named like the new
    ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.run(*passages(part))[0] for part in chunks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return (docs.drop("score", "predicted")
            .withColumn("score", score.asNondeterministic()(F.col(text).cast("string")))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
