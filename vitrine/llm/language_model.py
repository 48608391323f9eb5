"""Log-probability of texts by context-tree weighting over bytes.

A text is read as its lower-cased words, each followed by a space, and an end sign.  Every byte
is eight binary decisions.  For each decision, every context of 0 to DEPTH bytes before it keeps a
Krichevsky-Trofimov estimate; context-tree weighting mixes the estimates of all depths by how
well each subtree codes the training texts.

The counts of byte runs are gathered from all texts, and the tree is weighted in parts that share
their last two context bytes; only the top of the tree, at most 65,280 nodes of one context
byte, passes the driver.  Texts are scored in chunks that each receive just the runs they hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored
from vitrine.llm.words import text_blocks, word_hashes, word_spans

#: Context bytes; a run of DEPTH + 1 bytes fits a 64-bit key.
DEPTH = 5
#: Characters that are scored together.
CHUNK_CHARS = 40_000_000
#: Keys that wait at least before they are merged.
_WAITING = 1_000_000
#: Additive smoothing of the word model.
SMOOTHING = 0.1

_U = np.uint64
_END = 10
_HALF = math.log(0.5)
_RUN, _WORD = 0, 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BITS = np.arange(8)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte runs of the texts of a block with the first run of each, and word hashes with the first word of each."""
    starts, ends, first_word = word_spans(data, offsets)
    texts, lengths = len(offsets) - 1, ends - starts
    before = np.concatenate([[0], np.cumsum(lengths + 1)])
    first_run = before[first_word] + np.arange(texts + 1)
    places = before[:-1] + np.repeat(np.arange(texts), np.diff(first_word))
    inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    stream = np.full(first_run[-1], 32, np.uint8)
    stream[np.repeat(places, lengths) + inner] = _LOWER[data[np.repeat(starts, lengths) + inner]]
    stream[first_run[1:] - 1] = _END
    padded = np.concatenate([np.full(DEPTH, _END, np.uint8), stream]).astype(np.uint64)
    runs = np.zeros(len(stream), np.uint64)
    for i in range(DEPTH + 1):
        runs = runs << _U(8) | padded[i : i + len(stream)]
    # The bytes of the text before count as end signs.
    for k in range(DEPTH - 1):
        heads = first_run[:-1] + k
        heads = heads[heads < first_run[1:]]
        keep = _U((1 << 8 * (k + 1)) - 1)
        filler = _U(int.from_bytes(bytes([_END]) * (DEPTH + 1), "big"))
        runs[heads] = (runs[heads] & keep) | (filler & ~keep)
    return runs, first_run, word_hashes(data, starts, ends), first_word


def _lgamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers."""
    low = np.ones_like(x)
    for k in range(8):
        low = low * (x + k)
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(low)


def _block_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log-probability of a sequence with these counts."""
    return _lgamma(zeros + 0.5) + _lgamma(ones + 0.5) - _lgamma(zeros + ones + 1.0) - math.log(math.pi)


def _mixed(own: np.ndarray, deeper: np.ndarray, estimate: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Next-decision probability at a node: its own estimate and that of the deeper contexts, by their weights."""
    weight = 1 / (1 + np.exp(np.clip(below - estimate, -500, 500)))
    return weight * own + (1 - weight) * deeper


def _decisions(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per run and bit of its last byte: the node of the decision, and the bit."""
    last = (runs & _U(255)).astype(np.int64)[:, None]
    return (1 << _BITS) | (last >> (8 - _BITS)), (last >> (7 - _BITS)) & 1


def weigh(runs: np.ndarray, counts: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weight the subtrees that hang below contexts of ``top`` bytes.

    Returns for each run the mixed probability of its eight bits, and for each node at ``top``
    (context << 8 | decision) its counts of zeros and ones and its weighted log-probability.
    """
    node, bit = _decisions(runs)
    node, bit = node.astype(np.uint64).ravel(), bit.ravel()
    context = np.repeat(runs >> _U(8), 8)
    amount = np.repeat(counts.astype(float), 8)
    levels = []
    for depth in range(DEPTH, top - 1, -1):
        ids, at = np.unique((context & _U((1 << 8 * depth) - 1)) << _U(8) | node, return_inverse=True)
        ones = np.bincount(at, amount * bit, len(ids))
        zeros = np.bincount(at, amount, len(ids)) - ones
        estimate = _block_estimate(zeros, ones)
        if levels:
            _, lower_at, *_, lower = levels[-1]
            parent = np.zeros(len(lower), np.int64)
            parent[lower_at] = at
            below = np.bincount(parent, lower, len(ids))
            weighted = np.logaddexp(_HALF + estimate, _HALF + below)
        else:
            below, weighted = estimate, estimate
        levels.append((ids, at, zeros, ones, estimate, below, weighted))
    chance = None
    for _, at, zeros, ones, estimate, below, _ in levels:
        own = (np.where(bit, ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1)
        chance = own if chance is None else _mixed(own, chance, estimate[at], below[at])
    ids, _, zeros, ones, _, _, weighted = levels[-1]
    return chance.reshape(-1, 8), ids, zeros, ones, weighted


class Top:
    """The nodes of the tree with contexts of one byte and of none."""

    def __init__(self, nodes: list[tuple[int, float, float, float]]):
        self.counts = np.zeros((2, 256 * 256))
        below = np.zeros(256 * 256)
        for i, zeros, ones, weighted in nodes:
            self.counts[:, i] = zeros, ones
            below[i] = weighted
        estimate = _block_estimate(*self.counts)
        self.gap = below - estimate
        weighted = np.logaddexp(_HALF + estimate, _HALF + below).reshape(256, 256)
        self.root = self.counts.reshape(2, 256, 256).sum(axis=1)
        self.root_gap = weighted.sum(axis=0) - _block_estimate(*self.root)

    def log10(self, runs: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Log-probability of the last byte of each run."""
        node, bit = _decisions(runs)
        at = ((runs >> _U(8)) & _U(255)).astype(np.int64)[:, None] << 8 | node
        chance = deeper
        for counts, gap, i in ((self.counts, self.gap, at), (self.root, self.root_gap, node)):
            own = (np.where(bit, counts[1][i], counts[0][i]) + 0.5) / (counts[0][i] + counts[1][i] + 1)
            chance = _mixed(own, chance, 0.0, gap[i])
        return np.log10(chance).sum(axis=1)


class _Counts:
    """Distinct keys with their counts, merged whenever the parts waiting outnumber what is merged."""

    def __init__(self) -> None:
        self.parts, self.waiting, self.merged = [], 0, 0

    def add(self, keys: np.ndarray, training: np.ndarray) -> None:
        """Count the keys of a block; those outside training texts count nothing but are kept."""
        order = np.argsort(keys)
        self.parts.append(self._sum(keys[order], training[order].astype(np.int64)))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > max(self.merged, _WAITING):
            self.merge()

    @staticmethod
    def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
        return keys[first], np.add.reduceat(counts, first) if len(keys) else counts

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in self.parts)])
        counts = np.concatenate([np.zeros(0, np.int64), *(c for _, c in self.parts)])
        self.parts = []
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        del order
        self.parts = [self._sum(keys, counts)]
        self.waiting, self.merged = 0, len(self.parts[0][0])
        return self.parts[0]


def _gather(chunk: pa.Table) -> pa.Table:
    """Distinct runs and words of a chunk with their counts in training texts."""
    learn = np.array(chunk["learn"].to_pylist(), bool)
    found = {_RUN: _Counts(), _WORD: _Counts()}
    for row, data, offsets in text_blocks(chunk["text"]):
        runs, first_run, words, first_word = _runs(data, offsets)
        for kind, keys, first in ((_RUN, runs, first_run), (_WORD, words, first_word)):
            found[kind].add(keys, np.repeat(learn[row : row + len(first) - 1], np.diff(first)))
    tables = []
    for kind in list(found):
        keys, counts = found.pop(kind).merge()
        tables.append(pa.table({"chunk": pa.array(np.full(len(keys), chunk["chunk"][0].as_py()), pa.int64()), "kind": pa.array(np.full(len(keys), kind), pa.int32()), "key": keys.view(np.int64), "n": counts}))
    return pa.concat_tables(tables)


def _weigh_part(part: pa.Table) -> pa.Table:
    runs = part["key"].to_numpy().view(np.uint64)
    chance, ids, zeros, ones, weighted = weigh(runs, part["n"].to_numpy(), 2)
    bits = pa.array([row.tobytes() for row in chance.astype(np.float32)], pa.binary())
    none = pa.nulls(len(ids), pa.binary())
    pad = lambda values: pa.concat_arrays([pa.nulls(len(runs), pa.float64()), pa.array(values)])
    top = (ids & _U(0xFFFF)).astype(np.int64)
    return pa.table({"key": np.concatenate([runs.view(np.int64), top]), "bits": pa.concat_arrays([bits, none]), "zeros": pad(zeros), "ones": pad(ones), "weighted": pad(weighted)})


def _score(chunk: pa.Table, values: pa.Table, end: tuple[float, bool]) -> pa.Table:
    """Sum the values of the runs and words of each text of a chunk."""
    kinds, keys, value = (values[c].to_numpy() for c in ("kind", "key", "value"))
    known = values["known"].to_numpy(zero_copy_only=False)
    tables = {}
    for kind in (_RUN, _WORD):
        own = keys[kinds == kind].view(np.uint64)
        order = np.argsort(own)
        tables[kind] = own[order], value[kinds == kind][order], known[kinds == kind][order]
    out = []
    for _, data, offsets in text_blocks(chunk["text"]):
        runs, first_run, words, first_word = _runs(data, offsets)
        sums = []
        for kind, have, first in ((_RUN, runs, first_run), (_WORD, words, first_word)):
            at = np.searchsorted(tables[kind][0], have)
            for column in tables[kind][1:]:
                total = np.concatenate([[0], np.cumsum(column[at], dtype=float)])
                sums.append(total[first[1:]] - total[first[:-1]])
        out.append(np.stack([np.diff(first_word) + 1, sums[3] + end[1], sums[2] + end[0], sums[0], np.diff(first_run)]))
    tokens, seen, base, score, length = np.concatenate(out, axis=1)
    return pa.table({"id": chunk["id"], "learn": chunk["learn"], "n_tokens": tokens.astype(np.int64), "n_known": np.rint(seen).astype(np.int64), "base_score": base, "score": score, "bits_per_byte": -score / math.log10(2) / length})


def score_texts(docs: DataFrame, id_column: str, text_column: str, training: Column) -> DataFrame:
    """Log10 probabilities of all whole texts, learned from the rows where ``training`` is true.

    Returns the id column, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that
    training texts have), ``train_tokens``, ``base_score`` (smoothed word frequencies), ``score``
    (context-tree weighting) and ``bits_per_byte`` of the latter.  Null and blank texts consist of
    the end alone; rows whose ``training`` is null are held out.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.length("text")).alias("chars"), F.sum(F.col("learn").cast("long")).alias("texts")).first()
    chunks = max(8, math.ceil((size["chars"] or 0) / CHUNK_CHARS))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("id", F.length("text")), F.lit(chunks)))
    found = stored(rows.groupBy("chunk").applyInArrow(_gather, "chunk long, kind int, key long, n long"), "model-counts")
    totals = found.groupBy("kind", "key").agg(F.sum("n").alias("n"))

    words = stored(totals.filter(F.col("kind") == _WORD), "model-words")
    seen = words.agg(F.sum("n").alias("tokens"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct")).first()
    ends = size["texts"] or 0
    tokens = (seen["tokens"] or 0) + ends
    scale = tokens + SMOOTHING * (seen["distinct"] + (ends > 0) + 1)
    word_values = words.select("kind", "key", F.log10((F.col("n") + SMOOTHING) / scale).alias("value"), (F.col("n") > 0).alias("known"))

    suffix = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    parts = totals.filter(F.col("kind") == _RUN).select("key", "n", suffix.alias("suffix")).groupBy("suffix")
    tree = stored(parts.applyInArrow(_weigh_part, "key long, bits binary, zeros double, ones double, weighted double"), "model-tree")
    nodes = tree.filter("bits IS NULL").groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted")).collect()
    top = Top([tuple(r) for r in nodes])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(0).to_numpy().view(np.uint64)
            bits = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, 8)
            n = len(runs)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, _RUN), pa.int32()), batch.column(0), pa.array(top.log10(runs, bits)), pa.array(np.ones(n, bool))], ["kind", "key", "value", "known"])

    run_values = tree.filter("bits IS NOT NULL").select("key", "bits").mapInArrow(finish, "kind int, key long, value double, known boolean")
    values = found.select("chunk", "kind", "key").join(run_values.union(word_values), ["kind", "key"])
    end = (math.log10((ends + SMOOTHING) / scale), ends > 0)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, learn boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    scored = rows.groupBy("chunk").cogroup(values.groupBy("chunk")).applyInArrow(lambda a, b: _score(a, b, end), schema)
    return scored.select(
        F.col("id").alias(id_column), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte",
    )
