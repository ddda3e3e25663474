"""Groups words with their spelling variants: words that differ by one letter.

Rare words one letter away from a much more frequent one are mostly misspellings or odd
forms of it. Two words one letter apart share the first or the last half of the shorter
one, so only words with such a part in common are compared. There, one bitset per position
and letter holds the words with that letter in that place, and a query walks along its
letters once, for all words at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tavola.plans.common import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word's form is at least this many times as frequent.
RATIO = 5

#: Words compared together, words of one part that are indexed in one place, words of one
#: task, and 64-bit units of the sets that one step works on.
BATCH_WORDS = 1024
PART_WORDS = 16_384
TASK_ROWS = 100_000
QUERY_UNITS = 1 << 15

NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.string()),
                  ("best_n", pa.int64())])
NEAR_COLUMNS = "word string, n_near long, best string, best_n long"


def runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of Latin letters in every text, A-Z in lower case: `key, run`."""
    found = F.regexp_extract_all(F.col(text).cast("string"), F.lit(LETTERS), F.lit(0))
    return (docs.select(F.col(key).alias("key"), F.explode(found).alias("run"))
            .withColumn("run", F.translate("run", CAPITALS, SMALL)))


def count_words(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """The distinct words that are long and frequent enough: `word, n`."""
    return (words.select(F.col(word).alias("word")).filter(F.length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count))


def _parts(counts: DataFrame) -> DataFrame:
    """Each word under the halves it may share with a word one letter apart.

    A pair belongs to the length of its shorter word, `short`. The words of a part that has
    very many are indexed in several places, and visit all other places as guests.
    """
    parts = (counts.withColumn("length", F.length("word"))
             .withColumn("short", F.explode(F.array("length", F.expr("length - 1"))))
             .withColumn("at", F.explode(F.array(
                 F.struct(F.lit("first").alias("side"), F.expr("left(word, short div 2)").alias("part")),
                 F.struct(F.lit("last").alias("side"), F.expr("right(word, short div 2)").alias("part")))))
             .select("word", "n", "length", "short", "at.*"))
    where = ["side", "short", "part"]
    sizes = (parts.groupBy(*where).agg(F.count(F.lit(1)).alias("members"),
                                       F.min("length").alias("shortest"))
             .filter((F.col("members") > 1) & (F.col("shortest") == F.col("short")))
             .withColumn("places", F.ceil(F.col("members") / PART_WORDS).cast("int")))
    return (parts.join(sizes, where)
            .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("places") - 1)))
            .select(F.xxhash64(*where, "place").alias("hash"), *where, "place",
                    (F.col("place") != F.pmod(F.xxhash64("word"), "places")).alias("guest"),
                    "word", "n"))


class LetterSets:
    """The words of a list as bits, by the letter they have in each place.

    Words are rows of code points, filled up with 0. Only words of the same `group` are
    compared. Bits keep the order of the list.
    """

    def __init__(self, letters: np.ndarray, length: np.ndarray, group: np.ndarray):
        self.units = -(-len(length) // 64)
        self.places = [self._sets(column) for column in letters.T]
        self.groups = self._sets(group)
        self.lengths = self._sets(length)
        self.none = np.zeros((1, self.units), np.uint64)

    def _sets(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct values and the words that have each; the last set is empty."""
        distinct, row = np.unique(values, return_inverse=True)
        bits = np.zeros((len(distinct) + 1, self.units * 64), np.uint8)
        bits[row, np.arange(len(values))] = 1
        return distinct, np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def _pick(self, sets: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> np.ndarray:
        distinct, bits = sets
        at = np.minimum(np.searchsorted(distinct, values), len(distinct) - 1)
        return bits[np.where(distinct[at] == values, at, len(distinct))]

    def having(self, place: int, letter: np.ndarray) -> np.ndarray:
        return self._pick(self.places[place], letter) if 0 <= place < len(self.places) else self.none

    def of_length(self, length: np.ndarray) -> np.ndarray:
        return self._pick(self.lengths, length)

    def near(self, letters: np.ndarray, length: np.ndarray, group: np.ndarray,
             skip: np.ndarray) -> np.ndarray:
        """For each query, the words one letter apart from it.

        After each letter of the query, `same` are the words that agree so far, `other`
        those with one letter replaced, `longer` those with one letter more, and
        `shorter` those with one less. Where `skip` is above 0, words that share so many
        first letters with the query are left out.
        """
        same = self._pick(self.groups, group)
        other, longer, shorter, skipped, found = (np.zeros_like(same) for _ in range(5))
        for i in range(int(length.max()) + 1):
            at = skip == i
            skipped[at] = same[at] if i else 0
            at = length == i
            if at.any():
                found[at] = (other[at] & self.of_length(length[at])
                             | (longer | same)[at] & self.of_length(length[at] + 1)
                             | shorter[at] & self.of_length(length[at] - 1))
            if i == letters.shape[1]:
                break
            letter = letters[:, i]
            here = self.having(i, letter)
            other = other & here | same & ~here
            longer = (longer | same) & self.having(i + 1, letter)
            shorter = shorter & self.having(i - 1, letter) | same
            same = same & here
        return found & ~skipped


def _compare(rows: pa.Table, group: np.ndarray, first: int) -> pa.RecordBatch:
    """The words near each row from `first` on, among all rows that are no guests."""
    word, n, short = rows["word"].to_pylist(), rows["n"].to_numpy(), rows["short"].to_numpy()
    length = np.fromiter(map(len, word), np.int64, len(word))
    letters = np.zeros((len(word), int(length.max())), np.uint32)
    letters[np.arange(letters.shape[1]) < length[:, None]] = np.frombuffer(
        "".join(word).encode("utf-32-le"), np.uint32)
    # The most frequent words come first, so that a query's first bit is its best form.
    home = np.flatnonzero(~rows["guest"].to_numpy())
    home = np.array(sorted(home, key=lambda i: (-n[i], word[i])))
    index = LetterSets(letters[home], length[home], group[home])
    # Words that share their first halves as well were found there.
    skip = np.where(pc.equal(rows["side"], "last").to_numpy(), short // 2, 0)
    out = []
    step = max(1, QUERY_UNITS // index.units)
    for start in range(first, len(word), step):
        at = slice(start, start + step)
        near = index.near(letters[at], length[at], group[at], skip[at])
        # Two of the longer words belong to another part.
        near &= ~np.where((length[at] > short[at])[:, None], index.of_length(length[at]), 0)
        for i in np.flatnonzero(near.any(axis=1)):
            unit = int(np.flatnonzero(near[i])[0])
            bits = int(near[i, unit])
            best = home[unit * 64 + (bits & -bits).bit_length() - 1]
            out.append((word[start + i], int(np.bitwise_count(near[i]).sum()), word[best],
                        int(n[best])))
    columns = list(zip(*out)) or [()] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, NEAR.types)], schema=NEAR)


def _changes(rows: pa.Table) -> np.ndarray:
    """Where sorted rows begin a new part or place."""
    new = np.zeros(rows.num_rows, bool)
    for name in ("side", "short", "part", "place"):
        column = rows[name]
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return new


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares sorted rows a batch at a time, each with all indexed words of its part.

    The indexed words come before the guests, and stay while guests are left.
    """
    held, known = None, 0  # the first `known` rows were asked before and are only indexed
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new]).combine_chunks()
        while held.num_rows > known + BATCH_WORDS:
            begins, guest = _changes(held), held["guest"].to_numpy()
            cuts = np.flatnonzero((begins | guest)[known + BATCH_WORDS:])
            if not len(cuts):
                break
            cut = known + BATCH_WORDS + int(cuts[0])
            group = np.cumsum(begins)
            yield _compare(held.slice(0, cut), group[:cut], known)
            stay = np.flatnonzero((group[:cut] == group[cut]) & ~guest[:cut])
            known = len(stay)
            held = pa.concat_tables([held.take(stay), held.slice(cut)]).combine_chunks()
    if held is not None and held.num_rows > known:
        yield _compare(held, np.cumsum(_changes(held)), known)


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of each word's chain of forms: `word, root`.

    In each round every word takes its root's root. Forms are ever more frequent, so
    chains are short and end.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        new = cut_lineage(roots.join(further, "root", "left"))
        if not new.filter("further is not null").take(1):
            return roots
        roots = new.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH,
                   min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of `words` (one row per occurrence), each with its more usual form.

    Returns `word, form, root, n, n_near, form_n` for words of at least `min_length` letters
    (2 or more) and `min_count` occurrences `n`. `n_near` counts the words one letter apart,
    be it replaced, missing or added. The most frequent of these, or of equally frequent
    ones the first in code-point order, is the `form` if it is at least `ratio` times as
    frequent. Following the forms leads to the `root`, which is the word itself without a
    form. Null words are left out. Letters are compared as they are: count words in the
    spelling that they should be compared in.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be at least 2")
    counts = cut_lineage(count_words(words, word, min_length, min_count))
    rows = cut_lineage(_parts(counts))
    tasks = max(2 * words.sparkSession.sparkContext.defaultParallelism,
                -(-rows.count() // TASK_ROWS))
    near = (rows.repartition(tasks, "hash")
            .sortWithinPartitions("hash", "side", "short", "part", "place", "guest")
            .drop("hash").mapInArrow(_near_words, NEAR_COLUMNS)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(
                (-F.col("best_n")).alias("order"), "best", "best_n")).alias("first")))
    found = cut_lineage(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("first.best_n") >= ratio * F.col("n"), F.col("first")).alias("first"))
        .select("word", F.col("first.best").alias("form"), "n", "n_near",
                F.col("first.best_n").alias("form_n")))
    roots = _roots(found.filter("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                    "form_n"))
