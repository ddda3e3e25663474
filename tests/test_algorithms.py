import random

from tavola.functions.intervals import stabbing_max
from tavola.plans.common import rank_by


def test_stabbing_max_matches_brute_force(spark):
    random.seed(3)
    iv = []
    for k in range(3):
        for _ in range(50):
            a = random.randint(0, 60)
            iv.append((k, a, random.randint(a + 1, 64), random.randint(0, 1000)))
    qs = [(i, random.randint(0, 3), random.randint(0, 63)) for i in range(300)]
    intervals = spark.createDataFrame(iv, "k long, a long, b long, t long")
    queries = spark.createDataFrame(qs, "qid long, k long, p long")
    got = {r.qid: r.t for r in stabbing_max(intervals, queries, "k", "a", "b", "t", "p", "qid",
                                            6).collect()}
    want = {q: max([t for kk, a, b, t in iv if kk == k and a <= p < b], default=None)
            for q, k, p in qs}
    assert got == want


def test_rank_is_dense_and_ordered(spark):
    random.seed(5)
    seqs = random.sample(range(10**15, 10**15 + 10**12), 5000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(7)
    got = sorted((r.seq, r.rank) for r in rank_by(df, ["seq"]).collect())
    assert [r for _, r in got] == list(range(1, 5001))
