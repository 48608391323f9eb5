"""HyperMinHash sketches: per bucket, a leading-zero count and a few mantissa bits of the minimum.

A sketch has one 16-bit register per bucket.  Elements are dealt to buckets in rounds until
every bucket is filled, so that short sets have full sketches too; each register of two sets
agrees with a probability equal to their Jaccard similarity plus a small collision term.
"""

from __future__ import annotations

import numpy as np

from vitrine.llm.words import mix

MANTISSA_BITS = 10
_U = np.uint64
_EMPTY = _U(0xFFFFFFFFFFFFFFFF)
_LOW = _U(0xFFFFFFFF)


def minima(elements: np.ndarray, buckets: int) -> np.ndarray:
    """The smallest 32-bit rank that each bucket sees, over as many rounds as it takes to fill all."""
    found = np.full(buckets, _EMPTY)
    for turn in range(buckets):
        h = mix(elements + _U((turn * 0xD1342543DE82EF95 + 1) & 0xFFFFFFFFFFFFFFFF))
        where = ((h >> _U(32)) * _U(buckets)) >> _U(32)
        fresh = np.full(buckets, _EMPTY)
        np.minimum.at(fresh, where, h & _LOW)
        empty = found == _EMPTY
        found[empty] = fresh[empty]
        if not (found == _EMPTY).any():
            return found
    for b in np.flatnonzero(found == _EMPTY):
        found[b] = (mix(elements + _U(b + 1)) & _LOW).min()
    return found


def compress(ranks: np.ndarray) -> np.ndarray:
    """Leading zeros of a 32-bit rank in the upper six bits, the bits after its first one below them."""
    _, exponent = np.frexp(ranks.astype(np.float64))
    exponent = exponent.astype(np.int64)
    zeros = 32 - exponent
    r = ranks.astype(np.int64)
    shift = exponent - 1 - MANTISSA_BITS
    mantissa = np.where(shift >= 0, r >> np.maximum(shift, 0), r << np.maximum(-shift, 0)) & ((1 << MANTISSA_BITS) - 1)
    return (zeros << MANTISSA_BITS | mantissa).astype(np.uint16)


def sketch(elements: np.ndarray, buckets: int) -> np.ndarray:
    """The registers of a non-empty set."""
    return compress(minima(elements, buckets))


def jaccard_estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated similarity per row of two register tables, less the expected chance agreements.

    Two unrelated minima fall into the same register value with probability
    0.68 * 2**-MANTISSA_BITS * nm / (n + m)**2 for sets of n and m elements.
    """
    agree = (a == b).mean(axis=1)
    n, m = size_a.astype(float), size_b.astype(float)
    chance = 0.68 * 2.0**-MANTISSA_BITS * n * m / (n + m) ** 2
    return (agree - chance) / (1 - chance)
