"""Passages that repeat themselves within a text, and the texts without their repeats.

A run is a stretch of successive words that repeats with a period: words one period apart are
equal, the stretch holds at least two periods, and no neighbouring word carries it on.  A run of
period ``q`` matches itself ``q`` words further on, over at least as many words as the shortest run
leaves.  So lags are searched in ranges, each with the longest seed that its shortest match must
hold at a multiple of the seed's length:

* seeds are looked up at those places alone, and paired with equal word sequences of the same text
  at the lags of the range, which are at most four seed lengths; however repetitive a text is, its
  pairs number about twice its words per range;
* pairs of one lag are taken in order, and a seed that the match found so far already covers is
  not extended again, so each match is extended once to either side, by less than a seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run.
SHORTEST = 12
#: Words that are searched together; a longer text is searched alone.
BLOCK_WORDS = 1 << 19

_U = np.uint64
_PRIMES = (_U(2**31 - 1), _U(2**31 - 19))
_BASES = (1_000_003, 998_244_353)
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Sequences:
    """Hashes of any word sequences of a block: polynomials modulo two primes, 62 bits together."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.powers, self.sums = [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(1, np.uint64)
            while len(powers) <= self.size:
                powers = np.concatenate([powers, powers * _U(pow(base, len(powers), int(prime))) % prime])
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum((words % prime) * powers[: self.size] % prime, out=sums[1:])
            self.powers.append(powers)
            self.sums.append(sums % prime)

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """One hash for each sequence of ``length`` words from ``starts``."""
        found = np.zeros(len(starts), np.uint64)
        for prime, powers, sums in zip(_PRIMES, self.powers, self.sums):
            part = (sums[starts + length] + prime - sums[starts]) % prime * powers[self.size - starts] % prime
            found = (found << _U(31)) | part
        return found

    def extend(self, left: np.ndarray, lags: np.ndarray, below: int, step: int) -> np.ndarray:
        """By how many words, fewer than ``below``, matches of places ``lags`` apart go on from ``left`` in direction ``step``."""
        more = np.zeros(len(left), np.int64)
        jump = 1 << max(below - 1, 1).bit_length() - 1
        while jump:
            first = left + more if step > 0 else left - more - jump
            fits = np.flatnonzero((first >= 0) & (first + lags + jump <= self.size))
            same = fits[self.at(first[fits], jump) == self.at(first[fits] + lags[fits], jump)]
            more[same] += jump
            jump //= 2
        return more


def _pairs(hashes: np.ndarray, places: np.ndarray, texts: np.ndarray, seed: int, lags: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Seeds with equal later sequences at a lag of the range, and the places whose sequence recurs in their text."""
    order = np.argsort(hashes, kind="stable")
    places, hashes, text = places[order], hashes[order], texts[places[order]]
    fresh = np.ones(len(places), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    again = ~fresh
    again[:-1] |= ~fresh[1:]
    places, group = places[again], np.cumsum(fresh)[again]
    size = len(texts) + 1
    listed = group * size + places
    seeds = np.flatnonzero(places % seed == 0)
    at, rank = places[seeds], group[seeds] * size
    first = np.searchsorted(listed, rank + np.minimum(at + lags[0], size - 1))
    count = np.searchsorted(listed, rank + np.minimum(at + lags[1], size - 1)) - first
    left = np.repeat(at, count)
    right = places[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
    return left, right - left, np.sort(places)


def runs_of_block(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, period), by start and then period.

    ``words`` are 64-bit word hashes and ``texts`` the text of each word; different texts must be
    parted by a word that occurs once.
    """
    sequences = _Sequences(words)
    places = np.arange(len(words))
    found = [np.zeros((0, 3), np.int64)]
    seed, lags = SHORTEST // 4, (1, SHORTEST)
    while len(places := places[places + seed <= len(words)]):
        left, lag, places = _pairs(sequences.at(places, seed), places, texts, seed, lags)
        order = np.lexsort((left, lag))
        left, lag = left[order], lag[order]
        uncovered = np.ones(len(left) + 1, bool)
        uncovered[1:-1] = (lag[1:] != lag[:-1]) | (left[1:] != left[:-1] + seed)
        start, end, lag = left[uncovered[:-1]], left[uncovered[1:]] + seed, lag[uncovered[:-1]]
        start = start - sequences.extend(start, lag, seed, -1)
        end = end + sequences.extend(end, lag, seed, 1)
        whole = end - start >= np.maximum(SHORTEST - lag, lag)
        found.append(np.stack([start, end - start + lag, lag], axis=1)[whole])
        seed, lags = seed * 2, (lags[1], lags[1] * 2)
    runs = np.concatenate(found)
    # a run also repeats with multiples of its period; the smallest one counts
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in blocks of successive texts."""
    block, size = [], 0
    for text in column:
        words = (text.as_py() or "").encode().split()
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def _search(block: list[list[bytes]]) -> tuple[list[list[dict]], list[str]]:
    """Runs and collapsed text of each text of a block."""
    sizes = np.array([len(words) + 1 for words in block])
    starts = np.cumsum(sizes) - sizes
    hashes = np.zeros(sizes.sum(), np.uint64)
    for i, (start, words) in enumerate(zip(starts, block)):
        hashes[start : start + len(words)] = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        hashes[start + len(words)] = hash(("end of text", i)) & (2**64 - 1)
    texts = np.repeat(np.arange(len(block)), sizes)
    runs = runs_of_block(hashes, texts)
    # +1 where repeated words begin and -1 where they end
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(hashes) + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(hashes) + 1)
    kept = np.cumsum(change) == 0
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(hashes)))
    listed, collapsed = [], []
    for i, words in enumerate(block):
        own = runs[bounds[i] : bounds[i + 1]]
        listed.append([{"start": s - int(starts[i]), "length": n, "period": q} for s, n, q in own.tolist()])
        if len(own):
            words = [words[j] for j in np.flatnonzero(kept[starts[i] : starts[i] + len(words)])]
        collapsed.append(b" ".join(words).decode())
    return listed, collapsed


def periodic_runs(docs: DataFrame, text_column: str, runs_column: str = "runs", collapsed_column: str = "collapsed") -> DataFrame:
    """Add the runs of every whole text, and the text with each run cut to its first period.

    Words are parted by ASCII white space and numbered from 0, upper and lower case differ, and a
    run has at least ``SHORTEST`` words.  Runs are ordered by start, then period; the collapsed
    text joins the words that stay by one space.  Null and empty texts have no runs and an empty
    collapsed text.  Each row is judged alone, so repeated rows give equal results.  Columns with the
    new names are replaced.
    """
    rest = docs.drop(*({runs_column, collapsed_column} - {text_column}))
    kept = [c for c in rest.columns if c not in (runs_column, collapsed_column)]
    schema = rest.select(*kept, F.lit(None).cast(_RUNS).alias(runs_column), F.lit("").alias(collapsed_column)).schema

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in _blocks(batch.column(text_column)):
                runs, collapsed = _search(block)
                rows = batch.slice(first, len(block))
                first += len(block)
                added = [pa.array(runs, _ARROW_RUNS), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *added], [*kept, runs_column, collapsed_column])

    return rest.mapInArrow(task, schema)


def run_summary(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per text: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period.  A text without runs
    has nulls for the longest.  ``exponent_milli`` is how often the period fits, in thousandths.
    """
    found = periodic_runs(docs.select(id_column, text_column), text_column, "runs", "collapsed")
    rank = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", F.array_max(rank))
    return longest.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
