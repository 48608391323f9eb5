"""Benchmark tiling against a plain version, and the whole pipeline on given and on made-up rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vitrine.llm.contamination import MATCH_WORDS, Items, contaminated
from vitrine.llm.words import text_blocks, word_hashes, word_spans


def hashes(text):
    for _, data, offsets in text_blocks(pa.array([text])):
        return word_hashes(data, *word_spans(data, offsets)[:2])


def plain_coverage(text, item):
    a, b = text.split(), item.split()
    used_a, used_b = set(), set()
    while True:
        best = (0, 0, 0)
        for j in range(len(b)):
            for i in range(len(a)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in used_a and j + k not in used_b:
                    k += 1
                if k > best[0]:
                    best = (k, j, i)
        k, j, i = best
        if k < MATCH_WORDS:
            return len(used_b) / len(b)
        used_a.update(range(i, i + k))
        used_b.update(range(j, j + k))


def test_tiling_matches_a_plain_version():
    rng = random.Random(2)
    for _ in range(60):
        item = rng.choices("abcdefgh" if rng.random() < 0.3 else [f"w{i}" for i in range(60)], k=rng.randint(5, 40))
        text = rng.choices("xyz", k=5)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(item))
            text += item[at : at + rng.randint(3, 20)] + rng.choices("xyz", k=rng.randint(0, 2))
        got = Items([" ".join(item)]).coverage(hashes(" ".join(text))).get(0, 0)
        assert got == pytest.approx(plain_coverage(" ".join(text), " ".join(item)), abs=2 / len(item))


def test_reordered_passages_count_and_odd_rows_do_not(spark):
    item = " ".join(f"w{i}" for i in range(30))
    moved = " ".join([f"w{i}" for i in range(15, 30)] + ["and"] + [f"w{i}" for i in range(15)])
    docs = spark.createDataFrame([(1, f"x {moved} y"), (2, "w1 w2 w3 w4 w5 w6 w7"), (3, None), (4, ""), (5, "w1 " * 20_000)], "doc_id long, text string")
    items = spark.createDataFrame([(item,), (None,), ("",), ("w1 w2",)], "text string")
    assert {r.doc_id for r in contaminated(docs, items, "text", "text", 0.5).filter("contaminated").collect()} == {1}
    assert contaminated(docs, items.limit(0), "text", "text", 0.5).filter("contaminated").count() == 0
    assert contaminated(docs.limit(0), items, "text", "text", 0.5).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tables):
    folder = tables("odd")
    out = corpus_pipeline.run(spark, folder).toPandas()
    docs = spark.read.parquet(f"{folder}/documents.parquet").toPandas()
    assert 0.5 * len(docs) < len(out) < len(docs)
    assert not out["text"].fillna("").duplicated().any()
    assert out["round_trip"].all() and np.array_equal(out["n_tokens"], out["token_ids"].map(len) // 4)
    assert [c for c in docs.columns if c not in out.columns] == []


def test_a_long_passage_of_a_longer_item_is_contamination(spark):
    # Made-up words; the second text shares only a short run with the item.
    words = [f"w{i}" for i in range(1000)]
    docs = spark.createDataFrame([(1, " ".join(["x", *words[300:700], "y"])), (2, " ".join(["x", *words[:20], "y"]))], "doc_id long, text string")
    items = spark.createDataFrame([(" ".join(words),)], "text string")
    assert {r.doc_id for r in contaminated(docs, items, "text", "text", 0.5).filter("contaminated").collect()} == {1}


def test_exact_copies_go_whatever_other_columns_are_called(spark):
    rows = [(1, "a", 0, "x"), (2, "a", 0, "y"), (2, "a", 0, "z"), (3, None, 0, "x"), (4, "", 0, "x"), (2, "b", 0, "x"), (None, "c", 0, "x"), (5, "A", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int, keep_id string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text) for r in kept.collect())
    assert got == [(0, "c"), (2, "a"), (2, "b"), (4, ""), (5, "A")]


def test_documents_without_copies_are_not_shuffled(spark):
    rows = [(i, f"text {i}") for i in range(2000)] + [(2000, "text 7"), (2001, "text 8"), (2001, "text 8"), (None, "text 9"), (None, None), (2002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # lists of copies are too long to broadcast in a large corpus
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.doc_id, r.text) for r in kept.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan
    assert got == sorted([(i, f"text {i}") for i in range(2000) if i not in (7, 8)] + [(2000, "text 7"), (2001, "text 8"), (2002, "")])
