"""Near-duplicate groups against a brute-force comparison of all pairs of small made-up corpora."""

import random
import re

from vitrine.llm.near_duplicates import near_duplicate_classes


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up_corpus(seed, count, words_per_text):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)] + ["É", "x,y", "Straße"]
    rows = []
    while len(rows) < count:
        base = [rng.choice(vocabulary) for _ in range(rng.randint(1, words_per_text))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 100_003, rng.choice([" ", "\n", " \t"]).join(copy)))
    return rows


def test_matches_brute_force(spark):
    rows = made_up_corpus(1, 300, 120)
    rows += [(200_000, None), (200_001, ""), (200_002, " \n\t"), (200_003, "one two"), (200_004, "ONE\ttwo"), (200_005, "Two one")]
    docs = spark.createDataFrame([(i, t, "a", 1.0) for i, t in rows], "doc_id long, text string, class_id string, component double")
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_classes(docs, "doc_id", "text", 4, 0.8).collect()}
    assert got == brute_force(rows, 4)


def test_large_group_of_near_copies_meets_across_blocks(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(700):
        copy = list(base)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_classes(docs, "doc_id", "text", 4, 0.8).collect()}
    assert got == brute_force(rows, 4)


def test_empty_table_and_odd_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(empty, "doc_id", "text").count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicate_classes(docs, "doc_id", "text").collect()), key=str)
    assert rows == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True), (None, 1, 4, False)]
