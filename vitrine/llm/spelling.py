"""Groups spelling variants: frequent words that one edit turns into a much more frequent one.

Pairs of words one edit apart are the pairs that the vocabulary's acceptor, a transducer for one
inserted, deleted or replaced character, and the acceptor again accept together.  The composition
is cut into parts by the state it starts from.  Two words of at least ``m`` characters that are one
edit apart agree either in their first ``m // 2`` characters or, read backwards, in the rest of
``m``; so each word is sent, under both of these keys, to the start state that the key leads to,
and every start state gets a minimised acceptor of just the remaining characters.  A task hands on one row
per word with its number of near words and the most frequent of them, never the pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

#: Letters of Latin-script words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: States that a task keeps before it starts a new acceptor.
_STATES = 1_000_000
_ROWS = 20_000
_NEAR = "word string, n_near bigint, form_n bigint, form string"


class Acceptor:
    """Minimised acceptors that share their states; a state stands for the set of strings readable from it.

    The strings of a state are numbered in sorted order, so a path also tells which string it spells.
    """

    def __init__(self) -> None:
        self.ids: dict[tuple, int] = {}
        self.ends: list[bool] = []
        self.sizes: list[int] = []
        #: Arcs (character, next state, number of the state's strings before this arc's).
        self.arcs: list[tuple[tuple[str, int, int], ...]] = []
        self.shared: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def _state(self, ends: bool, nexts: tuple[tuple[str, int], ...]) -> int:
        key = (ends, nexts)
        found = self.ids.get(key)
        if found is None:
            found = self.ids[key] = len(self.ends)
            arcs, size = [], int(ends)
            for sign, state in nexts:
                arcs.append((sign, state, size))
                size += self.sizes[state]
            self.ends.append(ends)
            self.sizes.append(size)
            self.arcs.append(tuple(arcs))
        return found

    def add(self, strings: list[str], at: int = 0) -> int:
        """The state from which exactly the ``strings`` can be read; they are sorted, distinct and equal up to ``at``."""
        if len(strings) == 1:
            state = self._state(True, ())
            for sign in reversed(strings[0][at:]):
                state = self._state(False, ((sign, state),))
            return state
        ends = len(strings[0]) == at
        branches = groupby(strings[ends:], key=itemgetter(at))
        return self._state(ends, tuple([(sign, self.add(list(part), at + 1)) for sign, part in branches]))

    def common(self, a: int, b: int) -> list[tuple[int, int]]:
        """Numbers, in ``a`` and in ``b``, of the strings that both states accept."""
        if a == b:
            return [(i, i) for i in range(self.sizes[a])]
        found = self.shared.get((a, b))
        if found is None:
            found = [(0, 0)] if self.ends[a] and self.ends[b] else []
            others = {sign: (state, before) for sign, state, before in self.arcs[b]}
            for sign, state, before in self.arcs[a]:
                if sign in others:
                    other, skipped = others[sign]
                    found += [(before + i, skipped + j) for i, j in self.common(state, other)]
            self.shared[a, b] = found
        return found

    def replaced(self, start: int) -> Iterator[tuple[int, int]]:
        """Pairs of strings of a state that differ in one character."""
        places = [(start, 0)]
        while places:
            state, first = places.pop()
            arcs = self.arcs[state]
            for i, (_, one, before) in enumerate(arcs):
                places.append((one, first + before))
                for _, other, skipped in arcs[i + 1 :]:
                    for a, b in self.common(one, other):
                        yield first + before + a, first + skipped + b

    def inserted(self, short: int, long: int) -> Iterator[tuple[int, int]]:
        """Pairs of a string of ``short`` and one of ``long`` that has one character more.

        A character that doubles its neighbour counts as inserted after it, so each pair comes once.
        """
        places = [(short, 0, long, 0)]
        while places:
            state, first, other, start = places.pop()
            own = {sign: (after, before) for sign, after, before in self.arcs[state]}
            for sign, after, skipped in self.arcs[other]:
                low = high = 0
                if sign in own:
                    following, low = own[sign]
                    high = low + self.sizes[following]
                    places.append((following, first + low, after, start + skipped))
                for a, b in self.common(state, after):
                    if not low <= a < high:
                        yield first + a, start + skipped + b


def _near_in_part(acceptor: Acceptor, key: str, rows: list[tuple[str, str, str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """Per word of one start state: how many near words it has there, and the most frequent."""
    length, backwards = int(key[1:].partition(":")[0]), key[0] == "b"
    short = [(rest, word, n) for _, rest, word, n in rows if len(word) == length]
    long = [(rest, word, n) for _, rest, word, n in rows if len(word) > length]
    if not short or len(rows) == 1:
        return
    near: dict[str, list] = {}

    def link(word: str, other: str, n: int) -> None:
        best = near.setdefault(word, [0, n, other])
        best[0] += 1
        if n > best[1] or (n == best[1] and other < best[2]):
            best[1:] = n, other

    start = acceptor.add([rest for rest, _, _ in short])
    for i, j in acceptor.replaced(start):
        (_, a, n), (_, b, m) = short[i], short[j]
        link(a, b, m)
        link(b, a, n)
    if long:
        # a pair that also agrees in its first characters is found reading forwards
        same = length // 2
        for i, j in acceptor.inserted(start, acceptor.add([rest for rest, _, _ in long])):
            (_, a, n), (_, b, m) = short[i], long[j]
            if not (backwards and a[:same] == b[:same]):
                link(a, b, m)
                link(b, a, n)
    for word, (count, n, other) in near.items():
        yield word, count, n, other


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows (key, rest, word, n) that are sorted by key and rest."""
    # long words are read by recursion, one call per character
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 10_000_000))
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    acceptor, found = Acceptor(), []

    def packed() -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["word", "n_near", "form_n", "form"])

    for key, part in groupby(rows, key=itemgetter(0)):
        found += _near_in_part(acceptor, key, list(part))
        if len(acceptor.ends) + len(acceptor.shared) > _STATES:
            acceptor = Acceptor()
        if len(found) >= _ROWS:
            yield packed()
            found = []
    yield packed()


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """For words (word, n) of at least ``shortest`` characters: the number of words one edit away, and the most frequent.

    Ties go to the word that comes first in code-point order.  Words without near words are left out.
    """
    size = F.char_length("word")
    lengths = F.filter(F.array(size, size - 1), lambda m: m >= shortest)
    keyed = words.select("word", "n", F.explode(lengths).alias("m"), F.reverse("word").alias("back"))
    half = F.expr("m div 2")
    forwards = F.struct(F.concat(F.lit("f"), "m", F.lit(":"), F.substr("word", F.lit(1), half)).alias("key"), F.substr("word", half + 1).alias("rest"))
    others = F.col("m") - half
    backwards = F.struct(F.concat(F.lit("b"), "m", F.lit(":"), F.substr("back", F.lit(1), others)).alias("key"), F.substr("back", others + 1).alias("rest"))
    parts = keyed.select(F.explode(F.array(forwards, backwards)).alias("part"), "word", "n").select("part.key", "part.rest", "word", "n")
    found = parts.repartition("key").sortWithinPartitions("key", "rest").mapInArrow(_near_words, _NEAR)
    order = F.struct((-F.col("form_n")).alias("n"), "form")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(order).alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form"
    )


def word_counts(docs: DataFrame, text_column: str, shortest: int, fewest: int, letters: str = LETTERS) -> DataFrame:
    """Words of all whole texts, A-Z in lower case, with their number of occurrences."""
    text = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(letters), F.lit(0))).alias("word"))
    counts = words.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= fewest)


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that the forms of each word lead to; every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if longer.filter("moved").isEmpty():
            return roots
        roots = longer.drop("moved")


def spelling_variants(docs: DataFrame, text_column: str, shortest: int = 5, fewest: int = 3, ratio: int = 2) -> DataFrame:
    """Per word: its number of occurrences and of near words, and the form and root that it is a variant of.

    Words are runs of Latin letters of at least ``shortest`` characters that occur ``fewest`` times or more in all
    texts.  A word's form is its most frequent near word, if that is at least ``ratio`` times as
    frequent as the word; its root is where following forms ends, or the word itself.  Null and empty
    texts have no words; repeated rows count each time; other columns are not used.
    """
    words = stored(word_counts(docs, text_column, shortest, fewest), "spelling-words")
    near = words.join(near_words(words, shortest), "word", "left")
    varies = F.col("form_n") >= ratio * F.col("n")
    judged = stored(
        near.select("word", F.when(varies, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(varies, F.col("form_n")).alias("form_n")),
        "spelling-forms",
    )
    return judged.join(_roots(judged.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
