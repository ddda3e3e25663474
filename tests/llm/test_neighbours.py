"""Nearest neighbours against comparing all vectors, drawn at random."""

import numpy as np

from tavola.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id string"


def exact(ids, vectors, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    score = np.round(unit @ unit[query], 12)
    score[ids == ids[query]] = -2
    return [int(ids[i]) for i in np.lexsort((ids, -score))[:k]]


def test_finds_most_neighbours_of_random_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((2000, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]  # copies: the smallest ids are the nearest
    ids = np.arange(2000)
    frame = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)], SCHEMA)
    found = neighbours.nearest(frame, frame.filter("vec_id % 50 = 0")).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query"], r["rank"])):
        by_query.setdefault(r["query"], []).append(r["id"])
    assert set(map(len, by_query.values())) == {5} and len(by_query) == 40
    true = {q: exact(ids, vectors.astype(float), q, 5) for q in by_query}
    hits = sum(len(set(by_query[q]) & set(true[q])) for q in by_query)
    assert hits >= 0.95 * 200
    assert by_query[150] == [100, 101, 102, 103, 104]
    row = found[0]
    a, b = vectors[row["query"]].astype(float), vectors[row["id"]].astype(float)
    assert abs(row["score"] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [2.0, 0.1], "b"), (2, [-1.0, 0.0], "c"), (3, None, "d"),
            (4, [0.0, 0.0], "e"), (5, [1.0, None], "f"), (6, [1.0, float("nan")], "g"), (7, [], "h"),
            (8, [float("inf"), 1.0], "i"), (9, [1.0, 0.0, 0.0], "j"), (None, [1.0, 0.0], "k")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest(frame, frame).collect()
    assert {(r["query"], r["rank"], r["id"]) for r in found} == {
        (0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)}
    assert neighbours.nearest(frame.limit(0), frame).count() == 0
    assert neighbours.nearest(frame, frame.limit(0)).count() == 0
