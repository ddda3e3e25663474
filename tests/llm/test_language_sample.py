from pyspark.sql import functions as F

from tavola.llm import language


def test_rare_languages_are_learned(spark):
    # Made-up languages: each has words of its own. Ten of them have two texts each.
    names = ["aa", "bb"] * 500 + [f"r{c}" for c in "cdefghijkl"] * 2
    rows = spark.createDataFrame(
        [(i, " ".join(f"{n[1] * 3}{'xyz'[(i + j) % 3]}{n[1] * 2}" for j in range(40)), n)
         for i, n in enumerate(names)], "doc_id long, text string, lang string")
    model = language.fit(rows, limit=40)
    assert model.languages == sorted(set(names))
    found = language.identify(rows.filter(F.col("lang").startswith("r")), model)
    assert found.filter("lang_pred = lang").count() == 20
