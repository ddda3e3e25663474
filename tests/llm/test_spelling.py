"""Spelling variants against comparing all pairs of made-up words."""

import random
from collections import Counter

import pytest

from tavola.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(words):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 6 and c >= 5}
    pairs = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(p, key=lambda v: (-n[v], v)) if p else None for w, p in pairs.items()}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n[word], len(pairs[word]), n.get(form[word])


@pytest.mark.parametrize("part, batch", [(16_384, 1024), (5, 3)])
def test_finds_all_words_one_letter_apart(spark, monkeypatch, part, batch):
    monkeypatch.setattr(spelling, "PART_WORDS", part)
    monkeypatch.setattr(spelling, "BATCH_WORDS", batch)
    draw = random.Random(3)
    words = [w for _ in range(250) for w in
             ["".join(draw.choice("abé") for _ in range(draw.randint(5, 9)))] * draw.choice(
                 [4, 5, 6, 30, 150])]
    words += ["x" * 900 + "y"] * 5 + ["x" * 900] * 25 + ["x" * 899] * 130 + ["a😀cdef"] * 5 + [None]
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = spelling.group_variants(frame)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(variants(words), key=str)


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([(1, "Été-ÉTÉ x1Yz"), (2, None), (3, "")], "doc_id int, text string")
    assert [tuple(r) for r in spelling.runs(rows).collect()] == [
        (1, "Été"), (1, "ÉtÉ"), (1, "x"), (1, "yz")]
    assert spelling.group_variants(spelling.runs(rows.limit(0)), "run").count() == 0
