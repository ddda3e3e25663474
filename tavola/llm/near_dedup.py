"""Near-duplicates: texts that share most of their five-word shingles.

Every set of shingles gets a similarity sketch, in which two sets agree at a position as
often as they are similar. Sets that agree in a whole band of positions are compared in
full. Groups of copies stay cheap: a set is first compared with one or two members of each
band's bucket, and pairs are formed only between sets that this has not yet joined, and
that can be similar by what each has that no other set has, and by bitmaps of their items.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tavola.llm.columns import unused
from tavola.llm.components import connected
from tavola.llm.text_batch import TextBatch, chunks, mix, windows
from tavola.plans.common import cut_lineage
from tavola.sources.storage import scratch_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Positions are compared in bands. Of pairs with a similarity of 0.8, one in twenty
#: million agrees in no band; of more similar ones, fewer.
BANDS = 32
BAND_POSITIONS = 4
POSITIONS = BANDS * BAND_POSITIONS
_EMPTY = np.int64(1 << 40)
#: 64-bit words of the bitmap in which every item of a set marks one bit.
MARK_WORDS = 16

SKETCH = T.StructType([T.StructField("n_shingles", T.LongType()),
                       T.StructField("set_1", T.LongType()), T.StructField("set_2", T.LongType()),
                       T.StructField("bands", T.ArrayType(T.LongType()))])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, one after the other, and their number per text.

    A text with fewer words than a shingle has one shingle, all its words.
    """
    batch = TextBatch(texts, lower=True)
    words = batch.words()
    hashes, n_words = batch.hashes(words), words.per_text(batch.n)
    grams, first = windows(hashes, words.text, SHINGLE_WORDS)
    starts = np.searchsorted(words.text[first], np.arange(batch.n + 1))
    begin = np.cumsum(n_words) - n_words
    sets = []
    for i in range(batch.n):
        if 0 < n_words[i] < SHINGLE_WORDS:
            own = hashes[begin[i]:begin[i] + n_words[i]]
            place = np.arange(1, len(own) + 1, dtype=np.uint64)
            sets.append(mix(mix(own + place).sum(keepdims=True), seed=len(own)))
        else:
            sets.append(np.unique(grams[starts[i]:starts[i + 1]]))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], int)


def similarity_sketch(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of `POSITIONS` values for each set.

    In a round, every item is hashed to a position and leaves a random value there; a
    position keeps the least value of the first round that reached it. Most positions
    are filled in the first rounds. From round `POSITIONS` on, all items go to one given
    position in each round, so even a set of one item fills every position.
    """
    n = len(sizes)
    sketch = np.full((n, POSITIONS), _EMPTY)
    owner = np.repeat(np.arange(n), sizes)
    for r in range(2 * POSITIONS):
        if not len(items):
            break
        h = mix(items, seed=r + 1)
        value = (h & np.uint64(0xFFFFFFFF)).astype(np.int64)
        place = (((h >> np.uint64(32)) * np.uint64(POSITIONS)) >> np.uint64(32)).astype(np.int64)
        if r >= POSITIONS:
            place = np.full(len(items), r - POSITIONS)
        found = np.full(n * POSITIONS, _EMPTY)
        np.minimum.at(found, owner * POSITIONS + place, value)
        sketch = np.where(sketch == _EMPTY, found.reshape(n, -1), sketch)
        open_ = (sketch == _EMPTY).any(axis=1)[owner]
        items, owner = items[open_], owner[open_]
    return sketch


def _bands(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of positions; equal only for the same band."""
    parts = sketch.reshape(len(sketch), BANDS, BAND_POSITIONS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_POSITIONS):
        key = mix(key + parts[:, :, i], seed=i)
    return key.view(np.int64)


@F.arrow_udf(SKETCH)
def _sketches(texts: pa.Array) -> pa.Array:
    columns = [], [], [], []
    for part in chunks(texts):
        items, sizes = shingle_sets(part)
        ends = np.cumsum(sizes)
        total = np.zeros((2, len(items) + 1), np.uint64)
        np.cumsum(np.stack([items, mix(items, seed=99)]), axis=1, out=total[:, 1:])
        sums = (total[:, ends] - total[:, ends - sizes]).view(np.int64)
        for column, x in zip(columns, (sizes, *sums, _bands(similarity_sketch(items, sizes)))):
            column.append(x)
    sizes, one, two, bands = (np.concatenate(c) for c in columns)
    offsets = np.arange(len(bands) + 1, dtype=np.int32) * BANDS
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(one), pa.array(two),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))],
        names=SKETCH.names)


def item_marks(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of `MARK_WORDS` words for each set, with the bits that its items mark."""
    marks = np.zeros((len(sizes), MARK_WORDS), np.uint64)
    place = mix(items, seed=7)
    word = ((place >> np.uint64(6)) % np.uint64(MARK_WORDS)).astype(int)
    bit = np.uint64(1) << (place & np.uint64(63))
    np.bitwise_or.at(marks, (np.repeat(np.arange(len(sizes)), sizes), word), bit)
    return marks


@F.arrow_udf(T.StructType([T.StructField("items", T.ArrayType(T.LongType())),
                           T.StructField("marks", T.ArrayType(T.LongType()))]))
def _shingles(texts: pa.Array) -> pa.Array:
    items, sizes, marks = zip(*((*sets, item_marks(*sets))
                                for sets in map(shingle_sets, chunks(texts))))
    ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    steps = np.arange(len(ends), dtype=np.int32) * MARK_WORDS
    lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(x).ravel().view(np.int64)))
             for at, x in ((ends, items), (steps, marks))]
    return pa.StructArray.from_arrays(lists, names=["items", "marks"])


def _size_fits(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `a, b` whose full sets (`first, items`) are similar enough."""
    of = lambda side: sets.select(F.col("first").alias(side), F.col("items").alias(f"{side}_items"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    shared = F.size(F.array_intersect("a_items", "b_items"))
    union = F.size("a_items") + F.size("b_items") - shared
    return cut_lineage(both.filter(100 * shared >= percent * union).select("a", "b").distinct())


def _unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets whose sets aren't all in one component, with both components:
    their own, and `main`, the largest of the bucket."""
    labels = connected(links).withColumnRenamed("node", "first")
    placed = (members.join(labels, "first", "left")
              .withColumn("component", F.coalesce("component", "first")))
    main = (placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"),
                                   F.max_by("component", "n").alias("main"))
            .filter("parts > 1").drop("parts"))
    return cut_lineage(placed.join(main, "bucket"))


def _can_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough.

    They can't share what one has that no other set has (`own`). Each shared item marks the
    same bit in both sets, so they share no more items than bits, but for the items that
    found their bit marked already (`spare`).
    """
    n = [F.col(f"{x}.n_shingles") for x in (a, b)]
    bits = reduce(add, [F.bit_count(F.col(f"{a}.marks")[i].bitwiseAND(F.col(f"{b}.marks")[i]))
                        for i in range(MARK_WORDS)])
    shared = F.least(n[0] - F.col(f"{a}.own"), n[1] - F.col(f"{b}.own"),
                     bits + F.least(f"{a}.spare", f"{b}.spare"))
    return (100 + percent) * shared >= percent * (n[0] + n[1])


def group_near_copies(docs: DataFrame, percent: int = SIMILAR_PERCENT, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Every row's `key` with `n_shingles`, `component_id` and `kept`.

    Texts are linked if their shingle sets have at least `percent` of their union in
    common; a component is all that can be reached over links, and its smallest key stays.
    Texts without words are linked with nothing. Rows that repeat a key count as one
    document with the links of each. Rows without a key are kept and linked with nothing.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "sketches")
    (docs.select(F.col(key).alias("node"), _sketches(F.col(text).cast("string")).alias("s"))
     .select("node", "s.*").write.parquet(stored))
    rows = spark.read.parquet(stored)
    same_set = ["n_shingles", "set_1", "set_2"]
    sets = (rows.filter("n_shingles > 0 and node is not null").groupBy(*same_set)
            .agg(F.min("node").alias("first"), F.min("bands").alias("bands")))
    banded = sets.select("first", "n_shingles", F.explode("bands").alias("bucket"))
    shared = (banded.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("members"),
                   F.min(F.struct("first", "n_shingles")).alias("pivot")).filter("members > 1"))
    members = cut_lineage(banded.join(shared.drop("members"), "bucket"))

    nodes = members.select(F.col("first").alias(key)).distinct()
    items = cut_lineage(docs.select(key, F.col(text).cast("string").alias("text"))
                        .join(nodes, key, "left_semi")
                        .select(F.col(key).alias("first"), _shingles("text").alias("s"))
                        .select("first", "s.*"))

    # First each set with one member of its buckets.
    compared = members.filter((F.col("first") != F.col("pivot.first")) & _size_fits(
        F.col("n_shingles"), F.col("pivot.n_shingles"), percent))
    compared = cut_lineage(compared.select(F.col("pivot.first").alias("a"),
                                           F.col("first").alias("b")).distinct())
    links = _verified(compared, items, percent)

    # In the buckets that this leaves open, with the member that has the least of its own:
    # among edited copies, that is the one nearest to all others.
    members = members.drop("pivot")
    open_ = _unsettled(members, links)
    own = (items.join(open_.select("first").distinct(), "first", "left_semi")
           .select("first", F.explode("items").alias("item")).groupBy("item")
           .agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first")).filter("n = 1")
           .groupBy("first").agg(F.count(F.lit(1)).alias("own")))
    spare = F.size("items") - reduce(add, [F.bit_count(F.col("marks")[i]) for i in range(MARK_WORDS)])
    members = cut_lineage(members.join(open_.select("bucket").distinct(), "bucket", "left_semi")
                          .join(own, "first", "left").fillna(0, ["own"])
                          .join(sets.select("first", "bands"), "first")
                          .join(items.select("first", "marks", spare.alias("spare")), "first"))
    center = members.groupBy("bucket").agg(
        F.min(F.struct("own", "first", "n_shingles", "spare", "marks")).alias("y"))
    near = (members.alias("x").join(center, "bucket")
            .filter((F.col("x.first") != F.col("y.first")) & _can_be_similar("x", "y", percent))
            .select(F.least("x.first", "y.first").alias("a"),
                    F.greatest("x.first", "y.first").alias("b")).distinct()
            .join(compared, ["a", "b"], "left_anti"))
    near = cut_lineage(near)
    links = links.union(_verified(near, items, percent))

    # Then the pairs that share a bucket, but no component yet. The largest component of a
    # bucket needs no pairs of its own.
    open_ = _unsettled(members, links)
    one, other = open_.filter("component <> main").alias("x"), open_.alias("y")
    pairs = (one.join(other, (F.col("x.bucket") == F.col("y.bucket"))
                      & (F.col("x.component") != F.col("y.component"))
                      & ((F.col("y.component") == F.col("y.main"))
                         | (F.col("x.first") < F.col("y.first")))
                      & _can_be_similar("x", "y", percent)
                      # Of the buckets that a pair shares, one forms it.
                      & (F.array_min(F.array_intersect("x.bands", "y.bands"))
                         == F.col("x.bucket")))
             .select(F.least("x.first", "y.first").alias("a"),
                     F.greatest("x.first", "y.first").alias("b")).distinct()
             .join(compared.union(near), ["a", "b"], "left_anti"))
    labels = connected(links.union(_verified(cut_lineage(pairs), items, percent)))

    first = sets.select(*same_set, "first").join(
        labels.withColumnRenamed("node", "first"), "first", "left").select(
        *same_set, F.coalesce("component", "first").alias("component_id"))
    out = rows.drop("bands").join(first, same_set, "left").select(
        F.col("node").alias(key), "n_shingles",
        F.when(F.col("node").isNotNull(), F.coalesce("component_id", "node"))
        .alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, percent: int = SIMILAR_PERCENT, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The rows of `docs` that stay: one of each group of near-copies, with their columns."""
    gone = unused(docs, "gone")[0]
    groups = group_near_copies(docs, percent, key, text)
    dropped = groups.filter(~F.col("kept")).select(F.col(key).alias(gone)).distinct()
    return docs.join(dropped, docs[key] == dropped[gone], "left_anti")
