"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly those token sequences that byte-pair merging produces.  It starts
as one state with an arc for every byte.  Each merge ``u v -> w``, in order of priority, adds a
gadget: wherever ``u`` and then ``v`` could be read, ``w`` can be read instead and leads where
``v`` led; the state after ``u`` is replaced by a copy without the arc ``v``.  So a state is
named by the token just read and the number of merges applied to it, and an arc is found by
undoing gadgets, newest first, in the merge table.

A word is encoded by reading its bytes through a table of token prefixes and following the arcs
of the automaton; the one path that spells the word is its encoding.  Decoding joins the bytes
that label the arcs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WHITE = r"\t-\r \x85\xa0  -     　"
#: Splits a text into words before merging: contractions, then runs of letters, numbers, other signs and white space.
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
#: Encoded words that a worker remembers, and the longest of them.
_REMEMBERED = 300_000
_LONGEST = 64
#: Texts that a worker encodes or decodes at once.
_ROWS = 500
#: Key of a token in the prefix table, whose other keys are bytes.
END = -1


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write bytes as printable signs: their own, or the next free one from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """The compiled merges of a byte-level vocabulary in the tokenizers JSON format."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, signs = parsed["model"], _byte_of_sign()
        spell = lambda token: bytes(signs[c] for c in token)
        ids = {spell(token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.labels: dict[int, bytes] = {i: s.encode() for s, i in self.special.items()}
        self.turn: dict[tuple[int, int], int] = {}
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for b in range(256):
            if bytes([b]) in ids:
                self._add_label(ids[bytes([b])], bytes([b]), 0)
        for turn, merge in enumerate(model["merges"], 1):
            left, right = (spell(t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self._add_gadget(turn, ids[left], ids[right], ids[left + right], left + right)
        #: For each read prefix, by byte, the next prefix; at END the token that the prefix spells.
        self.table: dict[int, dict | int] = {}
        for token in self.born:
            state = self.table
            for b in self.labels[token]:
                state = state.setdefault(b, {})
            state[END] = token
        self.packed = {i: i.to_bytes(4, "little") for i in self.labels}
        self.arcs: dict[tuple[int, int], bool] = {}
        pattern = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.cut = regex.compile(f"({pattern})") if pattern else None
        self.words: dict[str, bytes] = {}

    def _add_label(self, token: int, label: bytes, turn: int) -> None:
        self.labels[token] = label
        self.born[token] = turn

    def _add_gadget(self, turn: int, left: int, right: int, joined: int, label: bytes) -> None:
        self.turn[left, right] = turn
        if joined not in self.born:
            self.parts[joined] = (left, right)
            self._add_label(joined, label, turn)

    def has_arc(self, after: int, token: int) -> bool:
        """Whether ``token`` can be read in the state that follows ``after``."""
        found = self.arcs.get((after, token))
        if found is None:
            if len(self.arcs) > _REMEMBERED:
                self.arcs.clear()
            found = self.arcs[after, token] = self._trace(after, token)
        return found

    def _trace(self, after: int, token: int) -> bool:
        applied = len(self.turn)
        while True:
            if self.turn.get((after, token), applied + 1) <= applied:
                return False
            if self.born[after] >= self.born[token]:
                if not self.born[after]:
                    return True
                applied, after = self.born[after] - 1, self.parts[after][1]
            else:
                applied, token = min(applied, self.born[token]), self.parts[token][0]

    def _prefixes(self, word: bytes, at: int) -> list[int]:
        """Tokens that the bytes from ``at`` on begin with, shortest first."""
        found, state, size = [], self.table, len(word)
        while at < size:
            state = state.get(word[at])
            if state is None:
                break
            if END in state:
                found.append(state[END])
            at += 1
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The path that spells ``word``.

        At each position the longest token with an arc comes first; a position that a path
        failed from is never tried again, because only one path leads to any position.
        """
        path: list[int] = []
        places, choices, dead = [0], [self._prefixes(word, 0)], set()
        labels, arcs, at, size = self.labels, self.arcs, 0, len(word)
        while at < size:
            if not choices[-1]:
                choices.pop()
                path.pop()
                dead.add(places.pop())
                at = places[-1]
                continue
            token = choices[-1].pop()
            end = at + len(labels[token])
            if path:
                arc = (path[-1], token)
                if not (arcs[arc] if arc in arcs else self.has_arc(*arc)):
                    continue
            if end in dead:
                continue
            path.append(token)
            if end < size:
                places.append(end)
                choices.append(self._prefixes(word, end))
            at = end
        return path

    def _word_ids(self, word: str) -> bytes:
        found = b"".join(map(self.packed.__getitem__, self.encode_word(word.encode())))
        if len(word) <= _LONGEST:
            if len(self.words) >= _REMEMBERED:
                self.words.clear()
            self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        known, out = self.words.get, []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.packed[self.special[part]])
            else:
                out += [known(w) or self._word_ids(w) for w in _WORDS.findall(part)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text that the labels of the arcs spell; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(definition: str) -> MergeAutomaton:
    """The automaton of a vocabulary, compiled once per worker."""
    return MergeAutomaton(definition)


def read_definition(path: str | None = None) -> str:
    """Read a tokenizers JSON file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that a worker holds few texts and results at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def encode(
    docs: DataFrame,
    text_column: str,
    definition: str,
    ids_column: str = "token_ids",
    count_column: str = "n_tokens",
    decoded_column: str | None = None,
) -> DataFrame:
    """Add the token ids of every whole text (binary, little-endian 32-bit integers) and their number.

    With ``decoded_column``, the text that the ids stand for is added too; a worker then needs one
    automaton for both.  A null text counts as empty and gets no tokens.  Columns with the new names are replaced.
    """
    new = {ids_column: pa.binary(), count_column: pa.int64()}
    values = {ids_column: F.lit(b""), count_column: F.lit(0).cast("long")}
    if decoded_column is not None:
        new[decoded_column], values[decoded_column] = pa.string(), F.lit("")
    rest = docs.drop(*new)
    schema = rest.withColumns(values).schema

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(definition)
        for batch in _parts(batches):
            ids = [model.encode(t or "") for t in batch.column(text_column).to_pylist()]
            results = [ids, (len(i) // 4 for i in ids), map(model.decode, ids)]
            added = [pa.array(list(r), kind) for r, kind in zip(results, new.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *new])

    return rest.mapInArrow(task, schema)


def decode(encoded: DataFrame, definition: str, ids_column: str = "token_ids", decoded_column: str = "decoded") -> DataFrame:
    """Replace token ids by the text that they stand for; null ids count as none."""
    rest = encoded.drop(decoded_column)
    schema = rest.drop(ids_column).withColumn(decoded_column, F.lit("")).schema

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(definition)
        for batch in _parts(batches):
            texts = [model.decode(i or b"") for i in batch.column(ids_column).to_pylist()]
            kept = [n for n in batch.schema.names if n != ids_column]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(texts, pa.string())], [*kept, decoded_column])

    return rest.mapInArrow(task, schema)
