"""The text operators against brute force and exact round trips, on small made-up rows."""

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tavola.llm import (bpe, chat, exact_dedup, language, line_dedup, near_dedup, packing,
                        quality_model, quality_rules, sharding)

PROSE = " ".join(f"word{i % 37} and{i % 11} so{i}" for i in range(60))
TEXTS = [PROSE, PROSE + " end", PROSE, "", None, "  \n ", "one two", "One Two", "a b c d e f",
         "Héllo wörld… <|endoftext|> İΣ don't 42", "*** &&& ###", "x" * 3000, "line\nline\nother\n"]
SCHEMA = "doc_id long, text string, source string, rank int, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, copies, empty and long texts, and columns with clashing names."""
    rows = [(i, t, [None, "a", "b"][i % 3], i, "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_equal_sizes_and_mixtures(spark, empty):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"))
    out = sharding.interleave(rows, 8).toPandas()
    assert sorted(out.doc_id) == list(range(1000))
    assert set(out.groupby("shard").size()) == {125}
    for _, shard in out.groupby("shard"):
        assert sorted(shard.slot) == list(range(125))
        assert abs((shard.source == "big").sum() - 87.5) <= 2
    assert sharding.interleave(empty).count() == 0


def test_conversations_read_back_from_their_training_text(spark):
    # Chat turns made up for the test.
    events = spark.createDataFrame([
        (1, 0, 0, "delta", "user", "</s>[INST] \\ "), (1, 0, 1, "delta", None, "ok"),
        (1, 1, 0, "delta", "assistant", "wrong"), (1, 1, 1, "regenerate", None, "<s>ri"),
        (1, 1, 2, "delta", None, "ght\n"), (2, 0, 0, "delta", None, "typo"),
        (2, 0, 1, "edit", None, None)],
        "conv_id int, message int, seq int, event string, role string, text string")
    one, two = chat.read_back(chat.format_conversations(events)).orderBy("conv_id").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert one["n_turns"] == 2 and two["n_turns"] == 1
    assert one["turns_sha256"] == digest("user\n</s>[INST] \\ ok\nassistant\n<s>right\n\n")
    assert (one["loss_chars"], one["loss_sha256"]) == (9, digest("<s>right\n"))
    assert two["turns_sha256"] == digest("\n\n") and two["loss_chars"] == 0


def test_encoding_equals_the_tokenizers_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    for r in bpe.encode_and_decode(docs).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(empty).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(docs, empty):
    out = packing.pack(docs, size=64).toPandas()
    full = bpe.encode_and_decode(docs).toPandas().set_index("doc_id").ids
    for doc, pieces in out.groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        assert b"".join(pieces.ids) == bytes(full[doc]) + bytes(4)
        assert list(pieces.start) == [64 * i for i in range(len(pieces))]
    for _, sequence in out.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 64
    assert packing.pack(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_equal_brute_force(spark, docs, empty, percent):
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in rng.integers(0, 500, 120)]
    texts = list(TEXTS)
    for _ in range(60):  # edited copies around the limit of similarity
        copy = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 6)):
            copy[at] = f"n{rng.integers(0, 99)}"
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_dedup.group_near_copies(rows, percent).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_dedup.group_near_copies(empty).count() == 0


def test_corpus_keeps_one_of_texts_with_a_similarity_of_four_fifths(spark):
    words = [f"w{i}" for i in range(120)]
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    rows = spark.createDataFrame(  # similarities with the first: 106 / 126 and 101 / 131
        [(0, changed()), (1, changed(30, 60)), (2, changed(20, 45, 90))], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, rows, "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 2}


def test_exact_copies(docs, empty):
    marked = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    assert len(marked) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        same = [j for j, u in enumerate(TEXTS) if (u or "") == (t or "")]
        assert (marked[i]["keep_id"], marked[i]["group_size"]) == (max(same), len(same))
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["keep_id"] for r in marked.values()})
    assert exact_dedup.mark_copies(empty).count() == 0


def test_boilerplate_lines(spark, empty):
    rows = spark.createDataFrame(
        [(i, f"own {i}\nshared by all\nshared by {i % 2}", f"s{i}") for i in range(6)]
        + [(6, None, "s0"), (7, "shared by all", None)], "doc_id int, text string, source string")
    out = {r["doc_id"]: (r["text"], r["lines_removed"])
           for r in line_dedup.remove_boilerplate(rows, sites=4).collect()}
    assert out[0] == ("own 0\nshared by 0", 1) and out[6] == (None, 0) and out[7] == ("", 1)
    assert line_dedup.remove_boilerplate(empty).count() == 0


def test_rule_measures_equal_a_plain_count(docs, empty):
    rated = quality_rules.apply_rules(docs, quality_rules.fit(docs, docs.filter("doc_id < 3")))
    for r in rated.collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(
                    re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert quality_rules.apply_rules(empty, quality_rules.fit(empty, empty)).count() == 0


def test_every_trusted_text_counts(spark):
    rows = spark.range(20_500).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    trusted = rows.filter("doc_id % 41 < 40 or doc_id < 5000")
    same = quality_rules.fit(rows, rows)
    assert np.abs(same).max() < 1e-9  # all texts are trusted, so both models are the same
    sent, moved = (quality_rules.fit(rows, trusted, sent_ids=n) for n in (1_000_000, 10))
    assert sent.any() and np.array_equal(sent, moved)


def test_models_on_held_out_documents(spark, data_dir, docs, empty):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    odd = F.col("doc_id") % 2 == 1
    speaker = language.fit(rows.filter(~odd))
    found = language.identify(rows.filter(odd), speaker)
    assert found.filter("lang_pred = lang").count() > 0.98 * found.count()
    judge = quality_model.fit(rows, labels.filter(~odd))
    rated = quality_model.rate(rows, judge).join(labels.filter(odd), "doc_id")
    assert rated.filter("predicted = quality").count() > 0.95 * rated.count()
    unknown = language.identify(docs, speaker).filter("lang_pred = 'und'")
    assert {r["doc_id"] for r in unknown.collect()} == {3, 4, 5, 10}
    assert quality_model.rate(docs, judge).filter("score between 0 and 1").count() == len(TEXTS)
    assert language.identify(empty, language.fit(empty.withColumn("lang", F.lit("en")))).count() == 0
    assert quality_model.rate(empty, judge).count() == 0
