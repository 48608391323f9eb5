"""Spelling variants against a comparison of every word with every other, on made-up texts."""

import random
import re
from collections import Counter

from vitrine.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def plain_variants(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in counts.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_equals_a_comparison_of_all_words(spark):
    rng = random.Random(11)
    words = []
    for _ in range(120):
        word = "".join(rng.choice("abÉéz") for _ in range(rng.randrange(4, 9)))
        words += [word] * rng.choice([1, 3, 5, 12])
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é", "b"]) + word[at + rng.randrange(2) :]
            words += [word.upper() if word.isascii() else word] * rng.choice([2, 3, 4, 8, 30])
    long = "".join(rng.choice("xyz") for _ in range(30_000))
    words += [long] * 3 + [long[:15_000] + long[15_001:]] * 6 + ["q" * 20_000] * 3 + ["q" * 20_001] * 4
    rng.shuffle(words)
    texts = [None, "", "12 34", *(" ".join(words[i : i + 50]) for i in range(0, len(words), 50))]
    texts += texts[3:5]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = spelling_variants(docs, "text").collect()
    assert len(rows) == len({r.word for r in rows})
    assert {tuple(r) for r in rows} == plain_variants(texts)
    assert sum(r.form is not None and r.root != r.form for r in rows) > 0


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string"), "text").count() == 0
