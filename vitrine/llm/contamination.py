"""Benchmark passages in training texts, found by greedy string tiling.

A text and a benchmark item are tiled: the longest run of words that both still have free is
marked in both, again and again, until no run of MATCH_WORDS words is left.  The share of the
item's words under tiles shows contamination however the passages are ordered.  Running
Karp-Rabin fingerprints find the shared runs, so texts without one are passed over at array speed.
The items come in blocks of bounded size, each of which meets all texts.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import fingerprints, text_blocks, word_hashes, word_spans

#: Shortest tile, in words.
MATCH_WORDS = 5
#: Words of one item under tiles that show contamination however long the item is.
PASSAGE_WORDS = 50
#: Items that are sent to the tasks at once, and the characters that they may have together.
ITEM_BLOCK = 10_000
BLOCK_CHARS = 8_000_000


class Items:
    """Benchmark items with the places of all their runs of MATCH_WORDS words."""

    def __init__(self, texts: list[str]):
        self.words: list[np.ndarray] = []
        for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            starts, ends, first_word = word_spans(data, offsets)
            hashes = word_hashes(data, starts, ends)
            self.words += [hashes[a:b] for a, b in zip(first_word[:-1], first_word[1:], strict=True)]
        runs = [fingerprints(w, MATCH_WORDS) for w in self.words]
        order = np.concatenate([np.zeros(0, np.uint64), *runs])
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        place = np.concatenate([np.zeros(0, int), *(np.arange(len(r)) for r in runs)])
        by_run = np.argsort(order, kind="stable")
        self.runs, self.item, self.place = order[by_run], item[by_run], place[by_run]

    def coverage(self, words: np.ndarray) -> dict[int, float]:
        """Per item that shares a run with a text, the share of its words under tiles."""
        return {item: count / len(self.words[item]) for item, count in self.tiled(words).items()}

    def tiled(self, words: np.ndarray) -> dict[int, int]:
        """Per item that shares a run with a text, the number of its words under tiles."""
        runs = fingerprints(words, MATCH_WORDS)
        first, last = np.searchsorted(self.runs, runs, "left"), np.searchsorted(self.runs, runs, "right")
        seeds = defaultdict(lambda: defaultdict(list))
        for i in np.flatnonzero(last > first):
            for k in range(first[i], last[i]):
                seeds[int(self.item[k])][int(i - self.place[k])].append(int(self.place[k]))
        return {item: covered(diagonals) for item, diagonals in seeds.items()}


def covered(diagonals: dict[int, list[int]]) -> int:
    """Words of an item under tiles.

    ``diagonals`` maps the distance between a place in the text and one in the item to the places
    in the item, ascending, where MATCH_WORDS equal words begin.
    """
    matches = []
    for shift, places in diagonals.items():
        start = before = places[0]
        for place in [*places[1:], None]:
            if place != before + 1:
                matches.append((-(before - start + MATCH_WORDS), start, start + shift))
                start = place
            before = place
    heapq.heapify(matches)
    in_item, in_text = set(), set()
    while matches:
        length, item, text = heapq.heappop(matches)
        free = [k for k in range(-length) if item + k not in in_item and text + k not in in_text]
        if len(free) == -length:
            in_item.update(range(item, item - length))
            in_text.update(range(text, text - length))
            continue
        start = before = None
        for k in [*free, None]:
            if before is None or k != before + 1:
                if before is not None and before - start + 1 >= MATCH_WORDS:
                    heapq.heappush(matches, (-(before - start + 1), item + start, text + start))
                start = k
            before = k
    return len(in_item)


def contaminated(docs: DataFrame, items: DataFrame, text_column: str, item_column: str, threshold: float) -> DataFrame:
    """The rows of ``docs`` with a boolean ``contaminated`` added (a column of that name is replaced).

    A text is contaminated when tiles cover at least ``threshold`` of the words of some item, or
    PASSAGE_WORDS of them, so that a long passage of a much longer item counts too.
    Items with fewer than MATCH_WORDS words cannot be told from chance and match nothing, like
    null and empty texts.
    """
    wanted = items.filter(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item")).distinct()
    size = wanted.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("item")), F.lit(0)).alias("chars")).first()
    blocks = max(1, -(-size["n"] // ITEM_BLOCK), -(-size["chars"] // BLOCK_CHARS))
    found = docs.withColumn("contaminated", F.lit(False))
    for block in range(blocks):
        texts = [r[0] for r in wanted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()]
        found = _marked(found, texts, text_column, threshold)
    return found


def _marked(docs: DataFrame, texts: list[str], text_column: str, threshold: float) -> DataFrame:
    items = docs.sparkSession.sparkContext.broadcast(Items(sorted(texts)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = np.array(batch.column("contaminated").to_pylist(), bool)
            for row, data, offsets in text_blocks(batch.column(text_column)):
                starts, ends, first_word = word_spans(data, offsets)
                words = word_hashes(data, starts, ends)
                shared = np.isin(fingerprints(words, MATCH_WORDS), items.value.runs)
                for i in np.unique(np.searchsorted(first_word, np.flatnonzero(shared), "right") - 1):
                    tiled = items.value.tiled(words[first_word[i] : first_word[i + 1]])
                    hits[row + i] |= any(n >= PASSAGE_WORDS or n / len(items.value.words[item]) >= threshold for item, n in tiled.items())
            yield batch.set_column(batch.schema.get_field_index("contaminated"), "contaminated", pa.array(hits))

    return docs.mapInArrow(task, docs.schema)
