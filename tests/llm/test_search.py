"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tavola.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs, queries, k):
    held = {d: c for d, t in docs if d is not None and (c := terms(t))}
    count, length = len(held), sum(c.total() for c in held.values())
    spread = Counter(t for c in held.values() for t in c)
    for query, text in queries:
        scores = Counter()
        for term in terms(text):
            weight = spread[term] and math.floor(
                1000 * math.log((2 * count + 2) / (2 * spread[term] + 1)))
            for doc, c in held.items():
                m = 10 + 90 * c.total() * count // length
                scores[doc] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        yield from ((query, i + 1, d, -s) for i, (s, d) in enumerate(best))


@pytest.mark.parametrize("block, shard", [(128, 1 << 15), (3, 20)])
def test_finds_the_best_documents(spark, tmp_path, monkeypatch, block, shard):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "SHARD_DOCS", shard)
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x_y", "don't"]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.1)), 63)] for _ in range(n))
    docs = [(i, text(draw.randint(1, 40))) for i in range(300)]
    docs += [(i + 300, docs[i][1]) for i in range(60)]  # ties
    docs += [(900, None), (901, ""), (902, "... !"), (903, "W1 " * 5000), (None, "w1 w2")]
    queries = [(i, text(12)) for i in range(15)] + [(50, None), (51, "nowhere"), (52, "w1 w1 W1")]
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, shard int")
    stored = str(tmp_path / "index")
    search.build_index(frame).write.parquet(stored)
    found = search.search(spark.read.parquet(stored), spark.createDataFrame(
        queries, "item_id int, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, queries, 5))


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    stored = str(tmp_path / "index")
    search.build_index(docs).write.parquet(stored)
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.search(spark.read.parquet(stored), asked).count() == 0
    assert search.search(spark.read.parquet(stored), asked.limit(0)).count() == 0


def test_packed_numbers_read_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**31, 5])
    data, end = search.pack(values)
    assert search.unpack(data).tolist() == values.tolist() and end[-1] == len(data)
