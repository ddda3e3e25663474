"""Language of each word and of each text, also where a text switches languages.

A linear-chain conditional random field labels the words of a text. What speaks for a
language in a word are weights of its beginning and end, its letter n-grams and the word
itself; learned transitions say how likely the language changes between two words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tavola.llm.columns import unused
from tavola.llm.text_batch import Spans, TextBatch, chunks, mix

UNKNOWN = "und"
#: Labelled texts that the model is fitted on, at most, besides those that a rare language
#: needs to have its least number. Bounds what the driver holds.
TRAINING_TEXTS = 800
LEAST_TEXTS = 20
#: Texts with a lower score have no clear language.
CLEAR_SCORE = 0.3
WEIGHTS = 1 << 16
NGRAM = 3
CHUNK_BYTES = 2 << 20
#: Features are made for so much text at once, as they take many times its room.
FEATURE_CHUNK_BYTES = 1 << 17

_LETTER = np.zeros(256, bool)
_LETTER[[i for i in range(256) if i > 127 or chr(i).isalpha()]] = True
LANGUAGE = T.StructType([T.StructField("lang_pred", T.StringType()),
                         T.StructField("score", T.DoubleType())])


def word_features(batch: TextBatch) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
    """The words; weights of whole words and affixes (a row each); n-gram weights and words."""
    words = batch.runs(_LETTER[batch.bytes])
    start, end = words.start, words.end
    fixed = []
    for kind, (a, b) in enumerate([(start, end), (start, np.minimum(start + 2, end)),
                                   (start, np.minimum(start + 3, end)),
                                   (np.maximum(end - 2, start), end),
                                   (np.maximum(end - 3, start), end)]):
        fixed.append(mix(batch.hashes(Spans(a, b, words.text)), seed=kind) % np.uint64(WEIGHTS))
    n = np.maximum(end - start - NGRAM + 1, 0)
    word = np.repeat(np.arange(len(words)), n)
    at = np.repeat(start - (np.cumsum(n) - n), n) + np.arange(len(word))
    code = np.zeros(len(word), np.uint64)
    for i in range(NGRAM):
        code = code << np.uint64(8) | batch.bytes[at + i]
    grams = mix(code, seed=7) % np.uint64(WEIGHTS)
    return words, np.stack(fixed).astype(np.int64), grams.astype(np.int64), word


def forward_backward(evidence: np.ndarray, start: np.ndarray, size: np.ndarray,
                     change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's label, and expected counts of label pairs.

    `evidence`: factors, one row per word; `start` and `size`: the chains' words;
    `change`: factors of label pairs. All chains move on together, a word per step.
    """
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    longest = int(size[0]) if len(size) else 0
    going = np.searchsorted(-size, -np.arange(longest), side="left")
    ahead = np.empty_like(evidence)
    now = None
    for t in range(longest):
        at = start[:going[t]] + t
        now = evidence[at] if now is None else (now[:len(at)] @ change) * evidence[at]
        now = now / now.sum(axis=1, keepdims=True)
        ahead[at] = now
    pairs = np.zeros_like(change)
    back = np.ones((0, evidence.shape[1]), evidence.dtype)
    for t in range(longest - 1, -1, -1):
        at = start[:going[t]] + t
        if len(back) < len(at):
            back = np.concatenate([back, np.ones((len(at) - len(back), back.shape[1]),
                                                 back.dtype)])
        here = ahead[at]
        if t:
            before, to = ahead[at - 1], evidence[at] * back
            scale = ((before @ change) * to).sum(axis=1, keepdims=True)
            pairs += change * (before.T @ (to / scale))
        both = here * back
        ahead[at] = both / both.sum(axis=1, keepdims=True)
        back = (evidence[at] * back) @ change.T
        back = back / back.sum(axis=1, keepdims=True)
    return ahead, pairs


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    change: np.ndarray

    def evidence(self, fixed: np.ndarray, grams: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Each word's factor for each language, the largest being 1."""
        total = self.weights[fixed].sum(axis=0)
        if len(grams):
            n = np.bincount(word, minlength=len(total))
            first = np.flatnonzero(n)
            total[first] += np.add.reduceat(self.weights[grams], (np.cumsum(n) - n)[first])
        return np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -30))

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The main language's number and its mean probability over the words of each text."""
        sizes, evidence = [np.zeros(0, int)], []
        for part in chunks(texts, FEATURE_CHUNK_BYTES):
            batch = TextBatch(part, lower=True)
            words, fixed, grams, word = word_features(batch)
            sizes.append(words.per_text(batch.n))
            evidence.append(self.evidence(fixed, grams, word))
        n = np.concatenate(sizes)
        if not n.sum():
            return np.zeros(len(n), int), np.zeros(len(n))
        likely, _ = forward_backward(np.concatenate(evidence), np.cumsum(n) - n, n,
                                     np.exp(self.change))
        text = np.repeat(np.arange(len(n)), n)
        mean = np.stack([np.bincount(text, p, len(n)) for p in likely.T], axis=1)
        mean /= np.maximum(n, 1)[:, None]
        return mean.argmax(axis=1), mean.max(axis=1)


def _training_features(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Words per text; weights of words and affixes; n-gram weights, and their number per word.

    The texts are read in short stretches and the numbers kept narrow, as all of this
    stays in the driver's memory while it trains.
    """
    parts = []
    for part in chunks(pa.array(texts, pa.string()), FEATURE_CHUNK_BYTES):
        batch = TextBatch(part, lower=True)
        words, fixed, grams, word = word_features(batch)
        parts.append((words.per_text(batch.n), fixed.astype(np.int32), grams.astype(np.int32),
                      np.bincount(word, minlength=len(words))))
    if not parts:
        return np.zeros(0, int), np.zeros((5, 0), int), np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(column, axis=-1) for column in zip(*parts))


def train(texts: list[str], labels: list[str], steps: int = 120, stretch: int = 20,
          seed: int = 5) -> Model:
    """Fits the field to texts with one language each.

    The texts are cut into stretches of words. Each training chain is two stretches, in
    a third of the cases from different texts, so that the field also sees changes.
    """
    languages = sorted(set(labels))
    k = len(languages)
    model = Model(languages, np.zeros((WEIGHTS, k), np.float32), np.zeros((k, k), np.float32))
    n, fixed, grams, per_word = _training_features(texts)
    if k < 2 or not len(per_word):
        return model
    truth = np.searchsorted(languages, labels)
    first = np.cumsum(n) - n
    pieces = np.array([f + np.resize(np.arange(i, min(i + stretch, m)), stretch)
                       for f, m in zip(first, n) for i in range(0, m, stretch)])
    truth = np.repeat(truth, n)
    gram_start = np.cumsum(per_word) - per_word
    rng = np.random.default_rng(seed)
    seen = np.full((WEIGHTS, k), 1e-6, np.float32)
    seen_change = np.full((k, k), 1e-6, np.float32)
    chains = min(256, len(pieces))
    size = np.full(chains, 2 * stretch)
    start = np.arange(chains) * 2 * stretch
    for _ in range(steps):
        one = rng.integers(0, len(pieces), chains)
        two = np.where(rng.random(chains) < 1 / 3, rng.integers(0, len(pieces), chains),
                       np.minimum(one + 1, len(pieces) - 1))
        at = np.concatenate([pieces[one], pieces[two]], axis=1).ravel()
        m = per_word[at]
        own = np.repeat(np.arange(len(at)), m)
        g = grams[np.repeat(gram_start[at] - (np.cumsum(m) - m), m) + np.arange(len(own))]
        f = fixed[:, at]
        likely, pairs = forward_backward(model.evidence(f, g, own), start, size,
                                         np.exp(model.change))
        label = truth[at]
        slope = likely.astype(np.float64)
        slope[np.arange(len(at)), label] -= 1
        index = np.concatenate([f.ravel(), g])
        rows = np.concatenate([np.tile(np.arange(len(at)), len(f)), own])
        step = np.stack([np.bincount(index, slope[rows, j], WEIGHTS) for j in range(k)], axis=1)
        seen += step ** 2
        model.weights -= (0.3 * step / np.sqrt(seen)).astype(np.float32)
        inner = label.reshape(chains, -1)
        found = np.bincount((inner[:, :-1] * k + inner[:, 1:]).ravel(), minlength=k * k)
        step = pairs - found.reshape(k, k)
        seen_change += step ** 2
        model.change -= (0.3 * step / np.sqrt(seen_change)).astype(np.float32)
    return model


def fit(labelled: DataFrame, limit: int = TRAINING_TEXTS, key: str = "doc_id",
        text: str = "text", lang: str = "lang") -> Model:
    """Fits a model on `limit` rows with a text and a language, chosen by a hash of the key.

    A language with fewer than `LEAST_TEXTS` rows among them gets more, as far as it has any.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = F.xxhash64(F.lit(3), key), F.col(key)
    n, total, draw, place = unused(labelled, "n", "total", "draw", "place")
    # Only texts with a low draw can be among the first ones, of all or of a large language. The
    # others are left out before the rest meets. There is one count per language, as in the
    # model itself.
    sizes = rows.groupBy(lang).agg(F.approx_count_distinct(key).alias(n)).withColumn(
        total, F.sum(n).over(Window.partitionBy()))
    sized = rows.select(key, lang).join(F.broadcast(sizes), lang)
    first = (sized.filter((order[0] / F.lit(2.0 ** 64) + 0.5) * F.col(total) < 4 * limit)
             .select(key).distinct().orderBy(*order).limit(limit))
    least = (sized
             .withColumn(draw, F.shiftrightunsigned(order[0], 11) / F.lit(float(1 << 53)))
             .filter(F.col(draw) * F.col(n) < 4 * LEAST_TEXTS).select(key, lang, draw).distinct()
             .withColumn(place, F.row_number().over(Window.partitionBy(lang).orderBy(draw, key)))
             .filter(F.col(place) <= LEAST_TEXTS).select(key))
    chosen = first.union(least).distinct()
    sample = rows.join(F.broadcast(chosen), key).select(key, text, lang).orderBy(key, lang).collect()
    return train([r[1] for r in sample], [str(r[2]) for r in sample])


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds `lang_pred` and `score` to every row.

    `score` is the mean probability of the main language over all words of the text. A
    text that is null or has no letter is `und` with score 0, as is every text if the
    model knows no language. Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(LANGUAGE)
    def label(texts: pa.Array) -> pa.Array:
        model = shared.value
        parts = [model.label(part) for part in chunks(texts, CHUNK_BYTES)]
        names = np.array(model.languages, object)
        best = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, int)
        score = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0), pa.float64())],
            names=LANGUAGE.names)

    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    found = unused(docs, "found")[0]
    worded = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    rated = docs.withColumn(found, label.asNondeterministic()(F.col(text).cast("string")))
    return rated.select(
        *docs.columns,
        F.when(worded, F.col(f"{found}.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(worded, F.col(f"{found}.score")).otherwise(0.0).alias("score"))
