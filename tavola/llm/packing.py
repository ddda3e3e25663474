"""Packing tokenised documents into training sequences of fixed length with little waste.

The plan is made from the number of pieces of each length alone, so it has the same size
for any corpus: combinations of lengths that fill a sequence exactly are used as often
as there are pieces for them, and what is left goes where it fits best. Each piece then
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tavola.llm.bpe import read_vocabulary, text_encoder
from tavola.llm.columns import unused
from tavola.llm.ranking import buckets_for, rank_in_groups
from tavola.llm.text_batch import chunks
from tavola.sources.storage import scratch_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class Plan:
    """Where the pieces of each length go, as runs of equal combinations.

    `runs` has rows of length, first rank, first sequence and offset: the piece of that
    length with the first rank lies in the first sequence, the next one in the next.
    """

    def __init__(self, counts: dict[int, int], size: int, parts: int = 3):
        self.size = size
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used = np.zeros(size + 1, np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []
        # Small pieces are worth most in small combinations, so these come first.
        for others in range(parts + 1):
            for length in range(size, 0, -1):
                while self.left[length] and (full := self._complement(length, others)):
                    self._fill(full)
        self._best_fit()

    def _place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def _fill(self, lengths: tuple[int, ...]) -> None:
        """Uses a combination as often as its rarest length allows."""
        n = min(int(self.left[x]) // lengths.count(x) for x in lengths)
        offset = 0
        for x in lengths:
            self._place(x, n, self.sequences, offset)
            offset += x
        self.sequences += n

    def _complement(self, length: int, parts: int) -> tuple[int, ...] | None:
        """`length` and as many available lengths as `parts` that fill up a sequence with it."""
        gap = self.size - length
        if gap < parts or (parts == 0 and gap):
            return None
        if parts == 0:
            return (length,)
        self.left[length] -= 1
        try:
            if parts == 1:
                return (length, gap) if self.left[gap] > 0 else None
            if parts == 2:
                pair = self._pair(self.left, gap)
                return (length, *pair) if pair else None
            for first in np.flatnonzero(self.left[:gap] > 0)[::-1].tolist():
                self.left[first] -= 1
                pair = self._pair(self.left, gap - first)
                self.left[first] += 1
                if pair:
                    return (length, first, *pair)
            return None
        finally:
            self.left[length] += 1

    @staticmethod
    def _pair(there: np.ndarray, total: int) -> tuple[int, int] | None:
        """The two available lengths with this sum that differ most."""
        if total < 2:
            return None
        low = np.arange(1, total // 2 + 1)
        fits = np.flatnonzero((there[low] > 0) & (there[total - low] > (low * 2 == total)))
        return (total - int(low[fits[0]]), int(low[fits[0]])) if len(fits) else None

    def _best_fit(self) -> None:
        """Puts what is left, longest first, into the fullest sequence that has room."""
        room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in range(self.size, 0, -1):
            while self.left[length]:
                n = int(self.left[length])
                gap = min((g for g, open_ in room.items() if g >= length and open_), default=0)
                if gap:
                    first, many = room[gap].pop()
                    if many > n:
                        room[gap].append((first + n, many - n))
                else:
                    # New sequences take as many pieces of this length as fit.
                    gap, first = self.size, self.sequences
                    many = max(1, n // (self.size // length))
                    self.sequences += many
                n = min(n, many)
                self._place(length, n, first, self.size - gap)
                room[gap - length].append((first, n))

    def table(self) -> np.ndarray:
        """The runs by length and first rank, one column each."""
        return np.array(sorted(self.runs), np.int64).reshape(-1, 4).T


def plan(counts: dict[int, int], size: int) -> Plan:
    """The plan with the fewest sequences, from exact combinations of up to 4, 3, 2 or 1 pieces."""
    least, best = -(-sum(n * length for length, n in counts.items()) // size), None
    for parts in (3, 2, 1, 0):
        new = Plan(counts, size, parts)
        best = new if best is None or new.sequences < best.sequences else best
        if best.sequences == least:
            break
    return best


def cut_documents(docs: DataFrame, vocabulary: str, size: int, key: str, text: str) -> DataFrame:
    """Every document's ids and an end mark, cut into pieces of at most `size` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encoder = text_encoder(shared.value)
        narrow = "<u2" if len(encoder.v.tokens) <= 1 << 16 else "<u4"
        for record in batches:
            done = 0
            for part in chunks(record.column(1)):
                rows, piece, length, ids = [], [], [], []
                for i, packed in enumerate(encoder.encode([t or "" for t in part.to_pylist()])):
                    whole = np.append(np.frombuffer(packed, "<u4"), END_OF_DOCUMENT).astype(narrow)
                    for k in range(0, len(whole), size):
                        rows.append(done + i)
                        piece.append(k // size)
                        length.append(min(size, len(whole) - k))
                        ids.append(whole[k:k + size].tobytes())
                done += len(part)
                yield pa.RecordBatch.from_arrays(
                    [record.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "piece", "length", "packed"])

    schema = T.StructType([docs.schema[key], T.StructField("piece", T.IntegerType()),
                           T.StructField("length", T.LongType()),
                           T.StructField("packed", T.BinaryType())])
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, schema)


PLACED = T.StructType([T.StructField("sequence_id", T.LongType()),
                       T.StructField("offset", T.LongType()), T.StructField("ids", T.BinaryType())])


def pack(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all documents into sequences of at most `size` tokens.

    Returns a row for each piece: `key`, `piece`, `start` (the document's tokens before
    it), `length`, `ids` (packed little-endian unsigned 32-bit integers), `sequence_id`
    and `offset`. A document is its ids and an end mark; only a longer one than `size` is
    cut. Null and empty texts are an end mark alone. Rows that repeat a key are packed
    each. The tokenised pieces are written to the cluster's shared folder once.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "token-pieces")
    (cut_documents(docs, vocabulary or read_vocabulary(), size, key, text)
     .write.option("compression", "zstd").parquet(stored))
    pieces = spark.read.parquet(stored)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan(counts, size).table()

    @F.arrow_udf(PLACED)
    def place(length: pa.Array, rank: pa.Array, packed: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        start = runs[0] << 40 | runs[1]
        run = np.searchsorted(start, length << 40 | rank, side="right") - 1
        ids = [np.frombuffer(b, f"<u{len(b) // n}").astype("<u4").tobytes()
               for b, n in zip(packed.to_pylist(), length.tolist())]
        return pa.StructArray.from_arrays(
            [pa.array(runs[2][run] + rank - runs[1][run]), pa.array(runs[3][run]),
             pa.array(ids, pa.binary())], names=PLACED.names)

    spread, rank, total, placed = unused(pieces, "spread", "rank", "total", "placed")
    pieces = pieces.withColumn(spread, F.shiftrightunsigned(
        F.xxhash64(key, "piece"), 11) / F.lit(float(1 << 53)))
    ranked = rank_in_groups(pieces, ["length"], spread, [key, "piece", "packed"],
                            buckets_for(pieces, sum(counts.values())), rank, total)
    return (ranked.withColumn(placed, place.asNondeterministic()("length", rank, "packed"))
            .select(key, "piece", (F.col("piece").cast("long") * size).alias("start"),
                    "length", f"{placed}.*"))
