"""Personal data spans against a plain search with the same rules.  All contact data is made up."""

import random
import re

from pyspark.sql import functions as F

from vitrine.llm.personal_data import LABELERS, find_personal_data, reliabilities


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def strict_spans(text):
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m[0])]


def odd_texts():
    rng = random.Random(4)
    parts = ["a@b.c", "x.y@mail-1.example.com", "@", "a@b", ".", "10.0.0.255", "1.2.3.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (555) 010-9999", "+1", "++44 20 7946 0000", " ", "é", "\U0001f600", "0", "00012", "-", "_d@e.f", "\n", "%", "+"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    return [None, "", *texts, "7" * 30_000, "a" * 100_000 + "@b.c", "1 " * 20_000, "a@b" + ".c" * 20_000]


def test_strict_spans_match_a_plain_search(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS spans", "1 AS id")
    got = {r.doc_id: r for r in find_personal_data(docs.repartition(8), "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == strict_spans(text), text and text[:200]
        assert set(map(tuple, got[i].base)) <= set(map(tuple, got[i].spans))


def test_announced_secrets_are_added(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        code = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append((i, ["some text of words", f'the token = "{code}" is set', f"write to u{i}@mail.example.com now", "+1 (555) 010-1234"][i % 4]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in find_personal_data(docs, "doc_id", "text").collect():
        assert [s.kind for s in row.spans] == [[], ["secret"], ["email"], ["phone"]][row.doc_id % 4]


def test_names_of_persons(spark):
    """Made-up people: known given names and titled names count, things called after people do not."""
    texts = {
        "We met Anna Schmidt in town": "Anna Schmidt",
        "é by Mrs. Zyx Ortega-Ruiz yesterday": "Mrs. Zyx Ortega-Ruiz",
        "Signed: Jean-Paul Dupont, director": "Jean-Paul Dupont",
        "at the John Miller Hospital today": None,
        "The Old Town of Annapolis and anna schmidt": None,
    }
    filler = [f"write to u{i}@mail.example.com now" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts] * 30 + filler)), "doc_id long, text string").withColumn("kind", F.lit(1))
    found = find_personal_data(docs, "doc_id", "text").join(docs, "doc_id").filter("text not like 'write%'").collect()
    assert len(found) == 30 * len(texts)
    for row in found:
        assert [(s.kind, row.text[s.start : s.end]) for s in row.spans] == ([("person", texts[row.text])] if texts[row.text] else [])
        assert row.base == []


def test_reliable_labelers_are_told_from_random_ones():
    rng = random.Random(1)
    counts = {}
    for _ in range(4000):
        truth = rng.random() < 0.4
        votes = tuple(int(rng.random() < (a if truth else b)) for a, b in [(0.9, 0.1), (0.85, 0.1), (0.5, 0.5), (0.9, 0.2), (0.8, 0.1), (0.7, 0.2)])
        counts[votes] = counts.get(votes, 0) + 1
    rates, _ = reliabilities([("number", v, n) for v, n in sorted(counts.items())])
    hit, miss = rates[LABELERS[0]]
    assert abs(hit - 0.9) < 0.05 and abs(miss - 0.1) < 0.05
    assert abs(rates[LABELERS[2]][0] - 0.5) < 0.05


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
