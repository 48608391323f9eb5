"""Personal data in texts: strict patterns, plus looser finds accepted by weak supervision.

Emails, network addresses, payment cards and phone numbers that satisfy strict rules always
count.  Long numbers, long mixed codes and names of persons are only candidates.  Several
labelers vote on every span: the strict pattern, a list of telling words before it, the signs
around it, its shape, its checksum and a gazetteer of given names.  Expectation-maximisation estimates from the votes on all texts how reliable each
labeler is and how likely each pattern of votes is personal data; a logistic classifier learns
these likelihoods and decides on the candidates.

Texts are only handled by SQL functions.  The driver sees one count per pattern of votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

#: Strict kinds in the order of their spans, then candidate kinds.
STRICT = ["email", "ip", "card", "phone"]
LOOSE = ["number", "secret", "person"]

#: Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alexander Alice Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christian Christine Claire Claudia"
    " Daniel David Elena Elizabeth Emily Emma Eva Fernando Francisco François Hans Helen Isabel Jacques James Javier Jean Jennifer"
    " Jessica John José Joseph Juan Julia Karl Katharina Klaus Laura Linda Louis Lucía Luis Manuel Margaret Maria Marie Martin Mary"
    " Matthias María Michael Michel Miguel Monika Nicolas Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah"
    " Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
#: Forms of address that stand before a name.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
#: Last words of names that belong to places, organisations and prizes called after a person.
_NOT_PERSONS = "Airport|Avenue|Award|Bridge|Church|College|Company|Foundation|Hospital|House|Institute|Platz|Prize|Road|School|Square|Street|University"
_NAME = r"\p{Lu}[\p{L}\x27’-]*+"

# Possessive loops keep long runs off the stack; a look-behind or \G starts each run only once.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?:\G|(?<![A-Za-z0-9]))(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{20,}+",
    "person": rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(TITLES)})\.? {_NAME}|(?:{'|'.join(GIVEN_NAMES)})(?:-{_NAME})? {_NAME})(?: {_NAME}){{0,2}}+",
}
_HINTS = {"email": "@", "ip": ".", "phone": "+", "person": " "}
#: Words that announce personal data.
_CUES = "token|secret|password|passwd|api.?key|card|visa|account|iban|phone|tel|call|fax|mobile|mail|contact|name|author|signed|born|dear"
#: Characters before a span that labelers look at.
_BEFORE = 24
LABELERS = ["strict", "cue", "signs", "shape", "checksum", "gazetteer"]

_SPAN = "struct<start:int,end:int,found:string,before:string>"


def _located(text: str, kind: str) -> Column:
    """All matches of a pattern with their places in code points and the text before them."""
    pattern = _PATTERNS[kind].replace("\\", "\\\\")
    hint = f"contains({text}, '{_HINTS[kind]}')" if kind in _HINTS else f"{text} rlike '[0-9]'"
    return F.expr(f"""
        CASE WHEN {hint} AND {text} rlike '{pattern}' THEN aggregate(
            zip_with(regexp_extract_all({text}, '{pattern}', 0), split({text}, '{pattern}', -1),
                (found, gap) -> named_struct('found', found, 'gap', gap)),
            named_struct('at', 0, 'spans', CAST(array() AS array<{_SPAN}>)),
            (s, x) -> named_struct(
                'at', s.at + length(x.gap) + coalesce(length(x.found), 0),
                'spans', IF(x.found IS NULL, s.spans, concat(s.spans, array(named_struct(
                    'start', s.at + length(x.gap), 'end', s.at + length(x.gap) + length(x.found),
                    'found', x.found, 'before', right(x.gap, {_BEFORE})))))),
            s -> s.spans)
        ELSE CAST(array() AS array<{_SPAN}>) END""")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the checksum of payment cards."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: str, span: Column) -> Column:
    """The strict rule for matches of a kind."""
    count = F.length(_digits(span["found"]))
    if kind == "ip":
        byte = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
        return F.forall(F.split(span["found"], "\\."), lambda part: part.rlike(byte))
    if kind == "card":
        return F.when(count.between(16, 19), _luhn(_digits(span["found"]))).otherwise(False)
    return count.between(8, 15) if kind == "phone" else F.lit(True)


def _vote(yes: Column, no: Column | None = None) -> Column:
    """1 for personal data, 0 against it, -1 for no opinion."""
    return F.when(yes, 1).when(F.lit(False) if no is None else no, 0).otherwise(-1)


def _judged(kind: str, strict: bool, span: Column) -> Column:
    """A span with the votes of all labelers."""
    found, before = span["found"], span["before"]
    digits = F.length(_digits(found))
    count = F.length(found)
    shape = {
        "number": _vote(digits.between(13, 19), digits > 19),
        "secret": _vote(count.isin(32, 40, 64), (count > 128) | (digits * 10 < count)),
        "person": _vote(~(called := found.rlike(f" ({_NOT_PERSONS})$")), called),
    }.get(kind, F.lit(-1))
    card_like = digits.between(13, 19)
    checksum = _vote(card_like & _luhn(_digits(found)), card_like) if kind in ("number", "card") else F.lit(-1)
    person = kind == "person"
    titled = found.rlike(f"^({'|'.join(TITLES)})\\b") if person else F.lit(False)
    votes = {
        # No strict pattern could tell names of persons from others, so it has no opinion on them.
        "strict": F.lit(-1 if person else int(strict)),
        "cue": _vote(before.rlike(f"(?i)\\b({_CUES})\\b") | titled),
        "signs": _vote(before.rlike("[=:]\\s*[\"']?$"), before.rlike("[A-Za-z0-9.,/_-]$")),
        "shape": shape,
        "checksum": checksum,
        "gazetteer": _vote(known := found.rlike(f"(?<!\\p{{L}})({'|'.join(GIVEN_NAMES)})(?!\\p{{L}})"), ~known) if person else F.lit(-1),
    }
    return F.struct(
        F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        *(votes[name].cast("int").alias(name) for name in LABELERS),
    )


def _each(rule: Callable[..., Column], *given: object) -> Callable[[Column], Column]:
    """A one-argument function for array operations: ``rule`` with its first arguments fixed."""
    return lambda span: rule(*given, span)


def _candidates(rows: DataFrame) -> DataFrame:
    """Judged spans of each row: ``strict`` ones by kind and place, and ``loose`` ones apart from them."""
    rows = rows.select("id", "text", *(_located("text", kind).alias(f"at_{kind}") for kind in _PATTERNS))
    kept = [F.filter(f"at_{kind}", _each(_passes, kind)).alias(f"ok_{kind}") for kind in STRICT]
    rows = rows.select("id", F.col("at_card").alias("at_number"), "at_secret", "at_person", *kept)
    strict = F.concat(*(F.transform(f"ok_{kind}", _each(_judged, kind, True)) for kind in STRICT))
    rows = rows.select("id", "at_number", "at_secret", "at_person", strict.alias("strict"))

    def apart(others: str, span: Column) -> Column:
        return ~F.exists(others, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))

    long_enough = F.filter("at_number", lambda s: F.length(_digits(s["found"])) >= 9)
    numbers = F.filter(long_enough, lambda s: apart("strict", s) & apart("at_secret", s))
    loose = F.concat(
        F.transform(numbers, _each(_judged, "number", False)),
        F.transform(F.filter("at_secret", _each(apart, "strict")), _each(_judged, "secret", False)),
        F.transform(F.filter("at_person", _each(apart, "strict")), _each(_judged, "person", False)),
    )
    return rows.select("id", "strict", loose.alias("loose"))


def reliabilities(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 60) -> tuple[dict, list[float]]:
    """Estimate labelers from counted vote patterns (kind, votes, count) by expectation-maximisation.

    Returns, per labeler, how often it votes yes on personal data and on other spans, and the
    probability that each pattern is personal data.  Labelers are taken as independent.
    """
    share, hit, miss = 0.5, [0.8] * len(LABELERS), [0.3] * len(LABELERS)
    chance = [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (_, votes, _) in enumerate(patterns):
            odds = math.log(share / (1 - share))
            for v, a, b in zip(votes, hit, miss, strict=True):
                odds += 0 if v < 0 else math.log(a / b) if v else math.log((1 - a) / (1 - b))
            chance[i] = 1 / (1 + math.exp(-odds))
        total = sum(n for _, _, n in patterns)
        share = (1 + sum(p * n for p, (_, _, n) in zip(chance, patterns, strict=True))) / (2 + total)
        for j in range(len(LABELERS)):
            for rate, start, weight in ((hit, 0.8, chance), (miss, 0.3, [1 - p for p in chance])):
                seen = sum(w * n for w, (_, v, n) in zip(weight, patterns, strict=True) if v[j] >= 0)
                yes = sum(w * n for w, (_, v, n) in zip(weight, patterns, strict=True) if v[j] == 1)
                rate[j] = (yes + 4 * start) / (seen + 4)
    return dict(zip(LABELERS, zip(hit, miss, strict=True), strict=True)), chance


def _features(kind: str, votes: tuple[int, ...]) -> list[float]:
    return [1.0, *(float(v == 1) for v in votes), *(float(v == 0) for v in votes), *(float(kind == k) for k in LOOSE)]


def span_classifier(patterns: list[tuple[str, tuple[int, ...], int]], steps: int = 400) -> list[float]:
    """Logistic weights that reproduce the estimated probabilities of all vote patterns."""
    _, chance = reliabilities(patterns)
    rows = [(_features(kind, votes), p, math.sqrt(n)) for (kind, votes, n), p in zip(patterns, chance, strict=True)]
    weights = [0.0] * len(_features("", (-1,) * len(LABELERS)))
    total = sum(n for *_, n in rows) or 1
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for x, p, n in rows:
            error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x, strict=True)))) - p
            slope = [s + error * n / total * a for s, a in zip(slope, x, strict=True)]
        weights = [w - 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def _accepted(span: Column, weights: list[float]) -> Column:
    n = len(LABELERS)
    level = F.lit(weights[0])
    for i, name in enumerate(LABELERS):
        level += F.when(span[name] == 1, weights[1 + i]).when(span[name] == 0, weights[1 + n + i]).otherwise(0.0)
    for i, kind in enumerate(LOOSE):
        level += F.when(span["kind"] == kind, weights[1 + 2 * n + i]).otherwise(0.0)
    return level > 0


def find_personal_data(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per input row: the id column, ``base`` (spans of the strict kinds) and
    ``spans`` (these and the accepted candidates), arrays of kind, start and end in code points,
    the end exclusive, ordered by kind and start.  Null and empty texts have no spans.  The
    model depends on the counts of all rows, not on their order.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    found = stored(_candidates(docs.select(F.col(id_column).alias("id"), text.alias("text"))), "personal-spans")
    spans = found.select(F.explode(F.concat("strict", "loose")).alias("span")).select("span.*")
    counts = spans.groupBy("kind", *LABELERS).count().orderBy("kind", *LABELERS).collect()
    weights = span_classifier([(r["kind"], tuple(r[n] for n in LABELERS), r["count"]) for r in counts])

    def places(column: Column) -> Column:
        return F.transform(column, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    accepted = F.filter("loose", lambda s: _accepted(s, weights))
    return found.select(
        F.col("id").alias(id_column), places(F.col("strict")).alias("base"), places(F.concat("strict", accepted)).alias("spans")
    )
