"""Toxicity of whole texts: a bidirectional gated recurrent network with attention pooling.

Each word enters the network with two numbers: how strongly the word itself and its most
telling run of characters point to toxic texts among the labelled ones.  The network reads
overlapping windows of words in both directions, pools them by attention and gives each window
a probability; a text is as toxic as its worst window.  Training is plain numpy on a bounded
sample; scoring runs in tasks over all windows of all texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import mix, text_blocks, word_hashes, word_spans

WINDOW = 32
STEP = 16
#: Bounds of the sample that the classifier learns from.
SAMPLE_TEXTS = 4000
SAMPLE_CHARS = 20_000

_BITS = 20
_GRAM = 5
_HIDDEN = 4
_FOLDS = 4
_BATCH = 4096
_U = np.uint64
_FOLD_CASE = np.arange(256, dtype=np.uint64)
_FOLD_CASE[65:91] += _U(32)
_FOLD_CASE[9:14] = 32


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of the words of a block and of its character runs.

    Returns the word slots, the run slots, the first run of each word and the first word of each
    text.  Runs are five bytes long and may begin with the gap before the word; a word too short
    for one has the whole word as its run.
    """
    starts, ends, first_word = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    words = (hashes >> _U(64 - _BITS)).astype(np.int64)
    padded = np.concatenate([[_U(32)], _FOLD_CASE[data], np.full(_GRAM, _U(32))])
    packed = np.zeros(len(data) + 1, np.uint64)
    for i in range(_GRAM):
        packed |= padded[i : i + len(packed)] << _U(8 * i)
    counts = np.maximum(ends - starts - _GRAM + 2, 1)
    first_run = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(starts - first_run[:-1], counts) + np.arange(first_run[-1])
    runs = packed[at]
    head = first_run[:-1]
    runs[head] = (runs[head] & _U(0xFFFFFFFF00)) | _U(32)
    short = np.flatnonzero(ends - starts < _GRAM - 1)
    runs[head[short]] = hashes[short]
    runs = (mix(runs) >> _U(64 - _BITS)).astype(np.int64)
    return words, runs, first_run, first_word


def _evidence(toxic: np.ndarray, clean: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """Signed root of the likelihood ratio of each slot, from the numbers of texts that have it."""
    n = toxic + clean
    share = texts[0] / max(1, sum(texts))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(toxic > 0, toxic * np.log(toxic / (n * share)), 0) + np.where(clean > 0, clean * np.log(clean / (n * (1 - share))), 0)
    sign = np.where(toxic > n * share, 1, -1)
    return np.nan_to_num(np.clip(sign * np.sqrt(2 * np.maximum(gain, 0)) / 4, -2, 4)).astype(np.float32)


@dataclass
class Network:
    """Evidence tables of words and character runs, and the weights of the network."""

    words: np.ndarray
    runs: np.ndarray
    weights: dict[str, np.ndarray]

    def inputs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two input numbers of each word of a block, and the first word of each text."""
        words, runs, first_run, first_word = _slots(data, offsets)
        if not len(words):
            return np.zeros((0, 2), np.float32), first_word
        return np.stack([self.words[words], np.maximum.reduceat(self.runs[runs], first_run[:-1])], axis=1), first_word

    def score(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The highest window probability of each text; 0 for texts without words."""
        out = np.zeros(len(column))
        for row, data, offsets in text_blocks(column):
            x, first_word = self.inputs(data, offsets)
            begins, owner = windows(first_word)
            chances = [
                _forward(self.weights, *_gather(x, begins[i : i + _BATCH], first_word[owner[i : i + _BATCH] + 1]))[0]
                for i in range(0, len(begins), _BATCH)
            ]
            if chances:
                np.maximum.at(out, row + owner, np.concatenate(chances))
        return out


def windows(first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of all overlapping windows and the texts they belong to; the last one may be short."""
    length = np.diff(first_word)
    counts = np.where(length > 0, 1 + np.maximum(0, -(-(length - WINDOW) // STEP)), 0)
    owner = np.repeat(np.arange(len(length)), counts)
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return first_word[owner] + turn * STEP, owner


def _gather(x: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows as (word, window, input), and which of their words exist."""
    at = begins[None, :] + np.arange(WINDOW)[:, None]
    real = at < stops[None, :]
    return x[np.where(real, at, 0)] * real[:, :, None], real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(w: dict[str, np.ndarray], side: str, x: np.ndarray, memory: list | None) -> np.ndarray:
    """Run one direction of gated recurrent units over (word, window, input)."""
    h = np.zeros((x.shape[1], _HIDDEN), np.float32)
    states = np.empty((len(x), x.shape[1], _HIDDEN), np.float32)
    given = x @ w["in" + side] + w["bias" + side]
    order = range(len(x)) if side == ">" else range(len(x) - 1, -1, -1)
    for t in order:
        gates = _sigmoid(given[t, :, : 2 * _HIDDEN] + h @ w["gate" + side])
        update, reset = gates[:, :_HIDDEN], gates[:, _HIDDEN:]
        fresh = np.tanh(given[t, :, 2 * _HIDDEN :] + (reset * h) @ w["state" + side])
        if memory is not None:
            memory.append((t, h, update, reset, fresh))
        h = h + update * (fresh - h)
        states[t] = h
    return states


def _forward(w: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, memory: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probability per window, and the attention paid to each word."""
    kept = {side: None if memory is None else [] for side in "><"}
    states = np.concatenate([_read(w, side, x, kept[side]) for side in "><"], axis=2)
    focus = np.where(real, states @ w["focus"], -1e9)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = (focus[:, :, None] * states).sum(axis=0)
    if memory is not None:
        memory |= kept | {"states": states, "pooled": pooled}
    return _sigmoid(pooled @ w["out"] + w["level"][0]), focus


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the weighted cross-entropy by back-propagation through time."""
    m: dict = {}
    chance, focus = _forward(w, x, real, m)
    error = ((chance - wanted) * weight).astype(np.float32)
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["out"], g["level"] = m["pooled"].T @ error, error.sum(keepdims=True)
    d_pooled = error[:, None] * w["out"]
    d_focus = (m["states"] * d_pooled).sum(axis=2)
    d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
    g["focus"] = np.einsum("tb,tbh->h", d_focus, m["states"])
    d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["focus"]
    for side, part in ((">", slice(0, _HIDDEN)), ("<", slice(_HIDDEN, None))):
        carried = np.zeros((x.shape[1], _HIDDEN), np.float32)
        for t, h, update, reset, fresh in reversed(m[side]):
            d = carried + d_states[t, :, part]
            d_fresh = d * update * (1 - fresh**2)
            d_mixed = d_fresh @ w["state" + side].T
            d_gates = np.concatenate([d * (fresh - h) * update * (1 - update), d_mixed * h * reset * (1 - reset)], axis=1)
            g["gate" + side] += h.T @ d_gates
            g["state" + side] += (reset * h).T @ d_fresh
            given = np.concatenate([d_gates, d_fresh], axis=1)
            g["in" + side] += x[t].T @ given
            g["bias" + side] += given.sum(axis=0)
            carried = d * (1 - update) + d_mixed * reset + d_gates @ w["gate" + side].T
    return g


def _start_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    w = {"focus": np.full(2 * _HIDDEN, 0.5), "out": np.full(2 * _HIDDEN, 0.5), "level": np.zeros(1)}
    for side in "><":
        w |= {
            "in" + side: np.concatenate([rng.normal(0, 0.3, (2, 2 * _HIDDEN)), np.full((2, _HIDDEN), 0.5)], axis=1),
            "bias" + side: np.zeros(3 * _HIDDEN),
            "gate" + side: rng.normal(0, 0.2, (_HIDDEN, 2 * _HIDDEN)),
            "state" + side: rng.normal(0, 0.2, (_HIDDEN, _HIDDEN)),
        }
    return {k: v.astype(np.float32) for k, v in w.items()}


def train(texts: list[str], toxic: list[int], passes: int = 10, steps: int = 12, seed: int = 0) -> Network:
    """Fit the network on labelled texts.

    The evidence that a text is trained with comes from the other folds.  Each pass picks the
    worst window of every text, as only whole texts are labelled, and takes some steps on them.
    """
    rng, wanted = np.random.default_rng(seed), np.array(toxic, np.float32)
    fold = np.array([zlib.crc32(t.encode()) % _FOLDS for t in texts], int)
    counts = np.zeros((2, _FOLDS, 2, 1 << _BITS), np.int32)
    slots = []
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        words, runs, first_run, _ = _slots(data, np.array([0, len(data)]))
        slots.append((words.astype(np.int32), runs.astype(np.int32), first_run.astype(np.int32)))
        for kind, found in enumerate((words, runs)):
            counts[kind, fold[i], int(toxic[i]), np.unique(found)] += 1

    def tables(use: np.ndarray) -> list[np.ndarray]:
        sizes = (int((wanted[use[fold]] == 1).sum()), int((wanted[use[fold]] == 0).sum()))
        return [_evidence(c[use, 1].sum(axis=0), c[use, 0].sum(axis=0), sizes) for c in counts]

    inputs: list[np.ndarray] = [np.zeros((0, 2), np.float32)] * len(texts)
    for k in range(_FOLDS):
        words_table, runs_table = tables(np.arange(_FOLDS) != k)
        for i in np.flatnonzero(fold == k):
            words, runs, first_run = slots[i]
            if len(words):
                inputs[i] = np.stack([words_table[words], np.maximum.reduceat(runs_table[runs], first_run[:-1])], axis=1)
    first_word = np.concatenate([[0], np.cumsum([len(x) for x in inputs])])
    x = np.concatenate([*inputs, np.zeros((1, 2), np.float32)])
    begins, owner = windows(first_word)
    weights = _start_weights(rng)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    both = 0 < wanted.sum() < len(wanted)
    balance = np.where(wanted == 1, 0.5 / max(1, wanted.sum()), 0.5 / max(1, (1 - wanted).sum()))
    turn = 0
    for _ in range(passes if both else 0):
        chance = np.concatenate([
            _forward(weights, *_gather(x, begins[i : i + _BATCH], first_word[owner[i : i + _BATCH] + 1]))[0] for i in range(0, len(begins), _BATCH)
        ])
        order = np.lexsort((-chance, owner))
        worst = order[np.unique(owner[order], return_index=True)[1]]
        chosen, real = _gather(x, begins[worst], first_word[owner[worst] + 1])
        for _ in range(steps):
            turn += 1
            g = _gradient(weights, chosen, real, wanted[owner[worst]], balance[owner[worst]])
            for k, (mean, square) in moment.items():
                mean += 0.1 * (g[k] - mean)
                square += 0.01 * (g[k] ** 2 - square)
                weights[k] -= (0.05 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)).astype(np.float32)
    words_table, runs_table = tables(np.ones(_FOLDS, bool))
    return Network(words_table.astype(np.float16), runs_table.astype(np.float16), weights)


def learn(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> Network:
    """Train on at most SAMPLE_TEXTS labelled texts of up to SAMPLE_CHARS characters, chosen by a hash of their id.

    Labels that are null are ignored; of repeated ids the highest label counts.  Without
    examples of both kinds every text gets the same score.
    """
    ids = (
        labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label_column).cast("int")).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(F.length("text") <= SAMPLE_CHARS)
    rows = texts.join(F.broadcast(ids), "id").select("id", "text", "label").toPandas().sort_values(["id", "text"])
    return train(rows["text"].tolist(), rows["label"].tolist())


def score(docs: DataFrame, text_column: str, network: Network, score_column: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row, from all windows of its whole text; null and blank texts get 0.

    A column with the name of the score is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)
    rows = docs.drop(score_column)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.value.score(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_column])

    return rows.mapInArrow(task, rows.withColumn(score_column, F.lit(0.0)).schema)
