"""Boilerplate lines against an exact count of their sites."""

from collections import defaultdict

from tavola.llm import line_dedup


def test_lines_near_the_limit_are_counted_exactly(spark):
    rows = [(i * 100 + s, f"site{s}", f" line {i} \nown {i}-{s}\n\nshared") for i in range(1, 30)
            for s in range(i)] + [(9000 + k, "site1", "often on one site") for k in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    sites = defaultdict(set)
    for _, site, text in rows:
        for line in text.split("\n"):
            if line.strip():
                sites[line.strip()].add(site)
    common = {x for x, where in sites.items() if len(where) >= 10}
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(frame).collect()}
    assert cleaned == {i: "\n".join(x for x in text.split("\n") if x.strip() not in common)
                       for i, _, text in rows}
