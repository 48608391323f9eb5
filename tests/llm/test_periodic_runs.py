"""Periodic runs against a search of every start and period, on small made-up texts."""

import random

from vitrine.llm.periodic_runs import SHORTEST, periodic_runs


def plain_runs(words):
    """Every maximal stretch by definition: extend each start with each period, smallest period first."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(SHORTEST, 2 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a " * 11, "a " * 12, "a " * 500, "ab cd ef " * 9 + "x", "é é " * 14, "A a " * 13]
    thue, fib = "a", ["a", "b"]
    for _ in range(9):
        thue += thue.translate({97: 98, 98: 97})
        fib.append(fib[-1] + fib[-2])
    texts += [" ".join(thue), " ".join(fib[-1]), " ".join("ab" * 40 + "ba" * 40)]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = [f"w{rng.randrange(9)}" for _ in range(rng.randrange(1, 40))] * rng.randrange(1, 5)
        texts.append("\n".join(words))
    return texts


def test_finds_exactly_the_runs_of_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(docs, "text").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs, text
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_empty_table_and_one_very_long_text(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(docs, "text").count() == 0
    passage = " ".join(f"n{i}" for i in range(200_000))
    docs = spark.createDataFrame([(1, f"{passage} {passage} {passage} end")], "doc_id long, text string")
    row = periodic_runs(docs, "text").first()
    assert [tuple(r) for r in row.runs] == [(0, 600_000, 200_000)]
    assert row.collapsed == f"{passage} end"
