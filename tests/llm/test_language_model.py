"""The language model against plain versions of its base score and of context-tree weighting."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import jobs
from vitrine.llm import language_model as lm


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_scores_of_documents(spark, tables):
    folder = tables("odd")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    counts = Counter()
    for i, text in docs:
        if i is not None and zlib.crc32(str(i).encode()) % 10:
            counts.update([*words(text), None])
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for i, text in docs:
        tokens = [*words(text), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        expected.append((str(i), len(tokens), sum(counts[t] > 0 for t in tokens), total, pytest.approx(base, rel=1e-9)))
    got = jobs.text_probabilities(spark, folder).collect()
    key = lambda r: (r[0], r[1], r[2])
    assert sorted([(str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got], key=key) == sorted(expected, key=key)
    held_out = [r for r in got if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def plain_tree(train, text):
    """Context-tree weighting by its definition, with frozen counts, for one text."""
    counts = Counter()
    code = lambda t: b"".join(w.encode() + b" " for w in words(t)) + b"\n"
    decisions = lambda b: [((1 << k) | (b >> (8 - k)), (b >> (7 - k)) & 1) for k in range(8)]
    for t in train:
        stream = b"\n" * lm.DEPTH + code(t)
        for i in range(lm.DEPTH, len(stream)):
            for node, bit in decisions(stream[i]):
                for d in range(lm.DEPTH + 1):
                    counts[stream[i - d : i], node, bit] += 1
    contexts = {}
    for context, node, _ in counts:
        if context:
            contexts.setdefault((context[1:], node), set()).add(context)

    def block(context, node):
        a, b = counts[context, node, 0], counts[context, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def children(context, node):
        return sum(weighted(c, node) for c in contexts.get((context, node), ()))

    def weighted(context, node):
        if len(context) == lm.DEPTH:
            return block(context, node)
        return np.logaddexp(math.log(0.5) + block(context, node), math.log(0.5) + children(context, node))

    total, stream = 0.0, b"\n" * lm.DEPTH + code(text)
    for i in range(lm.DEPTH, len(stream)):
        for node, bit in decisions(stream[i]):
            chance = None
            for d in range(lm.DEPTH, -1, -1):
                context = stream[i - d : i]
                a, b = counts[context, node, bit], counts[context, node, 1 - bit]
                own = (a + 0.5) / (a + b + 1)
                if chance is None:
                    chance = own
                else:
                    odds = math.exp(min(500, block(context, node) - children(context, node)))
                    chance = (odds * own + chance) / (odds + 1)
            total += math.log10(chance)
    return total


def test_tree_matches_its_definition(spark):
    texts = ["the cat sat", "The cat  ran", "a dog sat on the mat", "", None, "é the", "the cat sat on a dog"]
    docs = spark.createDataFrame([(i, t, i < 5) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in lm.score_texts(docs, "doc_id", "text", docs["learn"]).collect()}
    for i, text in enumerate(texts):
        assert got[i].score == pytest.approx(plain_tree(texts[:5], text), rel=1e-4)


def test_runs_keep_texts_apart():
    blocks = lm.text_blocks(pa.array(["ab", "", "c"]))
    _, data, offsets = next(blocks)
    runs, first, *_ = lm._runs(data, offsets)
    last = [int(r).to_bytes(lm.DEPTH + 1, "big").lstrip(b"\n") for r in runs]
    assert first.tolist() == [0, 4, 5, 8]
    assert last == [b"a", b"ab", b"ab ", b"ab \n", b"", b"c", b"c ", b"c \n"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(docs, "doc_id", "text", docs["doc_id"] > 0).count() == 0
