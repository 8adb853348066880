"""Sets of word shingles and their HyperMinHash registers.

A register keeps, for one of 128 buckets, the smallest fingerprint that fell into it, in 16 bits: the
number of its leading zeros (6 bits) and the bits after the first one (10 bits).
Two equal registers mean equal smallest fingerprints but for a small, known
share of collisions.
"""

from __future__ import annotations

import numpy as np

from classpulse.llm import textblocks as tb

BUCKETS = 128
EMPTY = 0xFFFF
_MANTISSA = 10
_REST = 57  # bits of a fingerprint below its bucket number


def shingle_sets(block: tb.Block, size: int, lower: bool = True) -> list[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text of a block.

    A text with fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    found = tb.words(block)
    hashes = tb.word_hashes(block, found, lower)
    prints = tb.Fingerprints(hashes)
    n = len(hashes) - size + 1
    starts = np.arange(max(n, 0))
    every = prints.of(starts, starts + size)
    sets = []
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if b - a >= size:
            s = np.sort(every[a : b - size + 1])
            keep = np.ones(len(s), dtype=bool)
            keep[1:] = s[1:] != s[:-1]
            sets.append(s[keep])
        elif b > a:
            sets.append(prints.of(np.array([a]), np.array([b])) ^ np.uint64(b - a))
        else:
            sets.append(every[:0])
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers, one row of ``BUCKETS`` per set."""
    result = np.full((len(sets), BUCKETS), EMPTY, dtype=np.uint16)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    if not sizes.sum():
        return result
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    bucket = (every >> np.uint64(_REST)).astype(np.int64)
    place = owner * BUCKETS + bucket
    first = np.ones(len(place), dtype=bool)  # sets are sorted, so the first of a bucket is its smallest
    first[1:] = place[1:] != place[:-1]
    rest = every[first] & np.uint64((1 << _REST) - 1)
    # Drop the lowest bits so that the value is exact as a floating-point number.
    mantissa, exponent = np.frexp((rest >> np.uint64(5)).astype(np.float64))
    zeros = np.minimum(_REST - 5 - exponent, 62).astype(np.uint16)
    bits = np.maximum((mantissa * 2 - 1) * (1 << _MANTISSA), 0).astype(np.uint16)
    result.reshape(-1)[place[first]] = (zeros << _MANTISSA) | bits
    return result


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of registers, corrected for chance collisions.

    Two different minima share a register with chance c = 2^-mantissa / 3 summed over the
    number of zeros; of the equal registers, the share expected by chance is taken off.
    """
    used = (a != EMPTY) | (b != EMPTY)
    equal = ((a == b) & used).sum(axis=-1)
    total = np.maximum(used.sum(axis=-1), 1)
    chance = 2.0**-_MANTISSA / 3
    return np.clip((equal / total - chance) / (1 - chance), 0, 1)
