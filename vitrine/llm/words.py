"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers without Python strings.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z.  All of these are single bytes in UTF-8, so words can be
found in the raw column buffer.  Two words share a hash with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_BYTE[65:91] = _BYTE[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to n."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, step in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, step, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts: (first row, bytes, offsets of rows in them).

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words in a block, and for each text the index of its first word."""
    n = len(data)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < n]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, from differences of a running polynomial sum."""
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text, as hashes.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    for _, data, offsets in text_blocks(column):
        starts, ends, first_word = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for i in range(size):
            runs = mix(runs) + words[i : i + len(runs)]
        runs = mix(runs)
        for lo, hi in zip(first_word[:-1], first_word[1:], strict=True):
            if hi - lo >= size:
                yield np.unique(runs[lo : hi - size + 1])
            elif hi > lo:
                short = np.zeros(1, np.uint64)
                for i in range(lo, hi):
                    short = mix(short) + words[i : i + 1]
                yield mix(short + _U(hi - lo))
            else:
                yield np.zeros(0, np.uint64)


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """Running Karp-Rabin fingerprints of every ``size`` successive word hashes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=total[1:])
    return (total[size:] - total[:-size]) * down[: len(words) - size + 1]
