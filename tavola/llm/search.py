"""Ranked search in a block-wise index of terms.

`build_index` turns documents into lists of the documents that hold each term, cut into
shards of neighbouring documents and compressed in blocks. `search` finds the best documents
for each query. In every shard it reads the lists of the most valuable terms in full until
no unseen document can still reach the best ones; of the other lists it only unpacks blocks
that may lift a document already found among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tavola.llm.text_batch import TextBatch, chunks

BLOCK = 128
#: A shard ends when it holds so many documents or terms with repeats.
SHARD_DOCS = 1 << 15
SHARD_TERMS = 1 << 21
#: Queries that are answered together.
QUERIES = 1000

TERM = np.zeros(256, bool)
TERM[48:58] = TERM[65:91] = TERM[97:123] = TERM[128:] = True

#: One row per shard and term. `packed` holds the documents and the term's occurrences in each,
#: `blocks` for every block its end in `packed`, its last document, its largest number of
#: occurrences and its smallest document length. In the row without a term, `packed` holds the
#: ids of the shard's documents and `blocks` their lengths.
INDEX = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("docs", pa.int64()),
                   ("length", pa.int64()), ("blocks", pa.binary()), ("packed", pa.binary())])
INDEX_COLUMNS = "shard long, term long, docs long, length long, blocks binary, packed binary"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each term of each text, as a hash, and the number of its text. Only A-Z is lower-cased."""
    batch = TextBatch(texts, lower=True)
    spans = batch.runs(TERM[batch.bytes])
    return batch.hashes(spans).view(np.int64), spans.text


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, text and number of occurrences, once for each term of a text."""
    term, text = _terms(texts)
    order = np.lexsort((text, term))
    term, text = term[order], text[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return term[first], text[first], np.diff(np.append(first, len(term)))


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in bytes of 7 bits, the lowest first, and the end of each number."""
    size = 1 + sum((values >> 7 * i > 0).astype(np.int64) for i in range(1, 5))
    end = np.cumsum(size)
    out = np.empty(int(end[-1]) if len(end) else 0, np.uint8)
    for i in range(int(size.max()) if len(size) else 0):
        has = size > i
        out[(end - size)[has] + i] = (values[has] >> 7 * i & 127) | np.where(size[has] > i + 1, 128, 0)
    return out, end


def unpack(data: np.ndarray) -> np.ndarray:
    last = data < 128
    if last.all():
        return data.astype(np.int64)
    ends = np.flatnonzero(last)
    first = np.append(0, ends[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(first, ends - first + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, first)


class Shard:
    """The terms of some documents, gathered until the index of the shard is written."""

    def __init__(self):
        self.ids, self.lengths, self.found = [], [], []
        self.docs = self.terms = 0

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        term, text, times = _occurrences(texts)
        self.found.append((term, text + self.docs, times))
        self.ids.append(ids)
        self.lengths.append(np.bincount(text, times, minlength=len(ids)).astype(np.int64))
        self.docs += len(ids)
        self.terms += int(times.sum())

    def index(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The row of the shard's documents, then one row per term."""
        lengths = np.concatenate(self.lengths)
        yield pa.record_batch([
            pa.array([shard]), pa.array([None], pa.int64()), pa.array([int((lengths > 0).sum())]),
            pa.array([int(lengths.sum())]), pa.array([lengths.tobytes()]),
            pa.array([np.concatenate(self.ids).astype(np.int64).tobytes()])], schema=INDEX)
        term, doc, times = (np.concatenate(c) for c in zip(*self.found))
        if not len(term):
            return
        order = np.argsort(term, kind="stable")
        term, doc, times = term[order], doc[order], times[order]
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
        docs = np.diff(np.append(first, len(term)))
        rank = np.arange(len(term)) - np.repeat(first, docs)
        step = np.diff(doc, prepend=0)
        step[first] = doc[first]
        packed, end = pack(np.stack([step, times], axis=1).ravel())
        end = end[1::2]
        start = np.append(0, end[first[1:] - 1])
        block = np.flatnonzero(rank % BLOCK == 0)
        block_end = np.append(block[1:], len(term)) - 1
        blocks = np.stack([
            end[block_end] - np.repeat(start, docs)[block], doc[block_end],
            np.maximum.reduceat(times, block), np.minimum.reduceat(lengths[doc], block)],
            axis=1).astype(np.int64)
        at = np.searchsorted(block, first) * blocks.itemsize * 4
        yield pa.record_batch([
            pa.array(np.full(len(first), shard)), pa.array(term[first]), pa.array(docs),
            pa.array(np.add.reduceat(times, first)), _slices(blocks.tobytes(), at),
            _slices(packed.tobytes(), start)], schema=INDEX)


def _slices(data: bytes, start: np.ndarray) -> pa.Array:
    """`data` cut at each `start`."""
    offsets = np.append(start, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    shard = Shard()
    for batch in batches:
        ids, at = batch["id"].to_numpy(), 0
        for texts in chunks(batch["text"]):
            shard.add(ids[at:at + len(texts)], texts)
            at += len(texts)
            if shard.docs >= SHARD_DOCS or shard.terms >= SHARD_TERMS:
                yield from shard.index(number)
                number, shard = number + 1, Shard()
    if shard.docs:
        yield from shard.index(number)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all documents with an id (a whole number): see `INDEX`.

    Terms are the longest runs of ASCII letters, digits and characters beyond ASCII. A null
    text has none. Store the index before searching it: every search reads it several times.
    """
    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
            .filter("id is not null").mapInArrow(_index, INDEX_COLUMNS))


class Postings:
    """One term's documents in a shard, unpacked block by block."""

    def __init__(self, weight: int, docs: int, blocks: bytes, packed: bytes, gain):
        self.weight, self.docs, self.gain = weight, docs, gain
        table = np.frombuffer(blocks, np.int64).reshape(-1, 4)
        self.end, self.last = table[:, 0], table[:, 1]
        self.packed = np.frombuffer(packed, np.uint8)
        #: No document of a block can gain more.
        self.most = weight * gain(table[:, 2], table[:, 3])
        self.bound = int(self.most.max())

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some blocks and their occurrences of the term."""
        start = np.append(0, self.end[:-1])
        if len(blocks) == len(self.end):
            data = self.packed
        else:
            data = np.concatenate([self.packed[a:b] for a, b in
                                   zip(start[blocks].tolist(), self.end[blocks].tolist())])
        values = unpack(data)
        doc = np.cumsum(values[::2])
        first = np.arange(len(blocks)) * BLOCK
        before = np.append(0, self.last[:-1])[blocks]
        shift = before - np.append(0, doc[first[1:] - 1])
        size = np.diff(np.append(first, len(doc)))
        return doc + np.repeat(shift, size), values[1::2]


def best(lists: list[Postings], lengths: np.ndarray, ids: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` documents with the highest score above 0, ties to the smaller id."""
    lists = sorted(lists, key=lambda p: -p.bound)
    rest = np.append(np.cumsum([p.bound for p in lists][::-1])[::-1], 0).tolist()
    score = np.zeros(len(ids), np.int64)
    floor, leaders, essential = 0, np.zeros(0, np.int64), 0

    def add(postings: Postings, blocks: np.ndarray) -> np.ndarray:
        doc, times = postings.read(blocks)
        score[doc] += postings.weight * postings.gain(times, lengths[doc])
        return doc

    def raise_floor(docs: np.ndarray) -> tuple[int, np.ndarray]:
        """The `k`-th best score so far, which the final one can only exceed."""
        if len(docs) <= k:
            return floor, docs
        top = docs[np.argpartition(-score[docs], k - 1)[:k]]
        return max(floor, int(score[top].min())), top

    # Until the remaining lists alone can't lift a document to the floor.
    while essential < len(lists) and rest[essential] >= floor:
        doc = add(lists[essential], np.arange(len(lists[essential].end)))
        floor, leaders = raise_floor(np.union1d(leaders, doc))
        essential += 1
    found = np.flatnonzero(score)
    for i in range(essential, len(lists)):
        postings = lists[i]
        found = found[score[found] + rest[i] >= floor]
        block = np.searchsorted(postings.last, found)
        most = np.append(postings.most, 0)[block]
        stay = score[found] + most + rest[i + 1] >= floor
        found, block = found[stay], block[stay]
        blocks = np.unique(block[block < len(postings.last)])
        if len(blocks):
            add(postings, blocks)
        floor, _ = raise_floor(found)
    found = found[score[found] > 0]
    top = found[np.lexsort((ids[found], -score[found]))[:k]]
    return ids[top], score[top]


def _search(k: int, count: int, length: int):
    """Searches the lists of one shard for the queries that they are given with."""
    def gain(times: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * words * count // length))

    def search(rows: pa.Table) -> pa.Table:
        out = [[], [], []]
        lists: dict[int, list[Postings]] = {}
        ids = lengths = None
        for row in rows.to_pylist():
            if row["term"] is None:
                ids = np.frombuffer(row["packed"], np.int64)
                lengths = np.frombuffer(row["blocks"], np.int64)
            elif row["weight"] > 0:
                postings = Postings(row["weight"], row["docs"], row["blocks"], row["packed"], gain)
                for query in row["queries"]:
                    lists.setdefault(query, []).append(postings)
        for query, own in lists.items():
            found, score = best(own, lengths, ids, k)
            out[0].append(np.full(len(found), query))
            out[1].append(found)
            out[2].append(score)
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]
        return pa.table(columns, names=["query", "doc", "score"])
    return search


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term, text = _terms(batch["text"])
        yield pa.record_batch([batch["query"].take(pa.array(text)), pa.array(term)],
                              names=["query", "term"])


def search(index: DataFrame, queries: DataFrame, k: int = 10, key: str = "item_id",
           text: str = "text") -> DataFrame:
    """The `k` best documents of a stored index for each query: `query, rank, doc, score`.

    A term's weight is floor(1000 ln((2 N + 2) / (2 n + 1))), where n of N documents hold it.
    Occurrences count less the more there are, and in longer documents. All scores are whole
    numbers; equal scores are ranked by document id. Queries without an id are left out,
    and those without any document above 0 have no rows. Queries with the same id are one.

    Every shard is searched on its own, for bounded groups of queries, and sends no more
    than `k` documents for each query.
    """
    totals = index.filter("term is null").agg(F.sum("docs"), F.sum("length"), F.count("shard")).first()
    count, length, shards = totals[0] or 0, totals[1] or 0, totals[2]
    asked = (queries.select(F.col(key).cast("long").alias("query"),
                            F.col(text).cast("string").alias("text")).filter("query is not null"))
    parts = -(-asked.count() // QUERIES) or 1
    part = F.pmod(F.xxhash64("query"), F.lit(parts)).alias("part")
    terms = (asked.mapInArrow(_query_terms, "query long, term long").groupBy(part, "term")
             .agg(F.sort_array(F.collect_set("query")).alias("queries")))
    lists = index.join(terms.select("term").distinct(), "term", "left_semi")
    weights = (lists.groupBy("term").agg(F.sum("docs").alias("n"))
               .select("term", F.floor(1000 * F.log((2 * F.lit(count) + 2) / (2 * F.col("n") + 1)))
                       .cast("long").alias("weight")))
    columns = ["shard", "part", "term", "docs", "weight", "queries", "blocks", "packed"]
    documents = (index.filter("term is null")
                 .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
                 .withColumn("weight", F.lit(0).cast("long"))
                 .withColumn("queries", F.lit(None).cast("array<long>")))
    found = (index.join(terms.join(weights, "term"), "term").select(*columns)
             .union(documents.select(*columns))
             .repartition(max(1, shards * parts), "shard", "part").groupBy("shard", "part")
             .applyInArrow(_search(k, count, max(length, 1)), "query long, doc long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query", "rank", "doc", "score"))
