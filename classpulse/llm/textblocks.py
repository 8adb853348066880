"""Vectorised text helpers: words, lines and substring fingerprints of whole Arrow columns.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space and
the control characters 9 to 13, so no multi-byte character is ever cut.
Fingerprints are 64-bit polynomial hashes; two different strings share one with
a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text forms a block of its own.
#: Fingerprints and counts take 8 bytes for each of these, in several arrays at a time.
BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        _powers[base] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Fingerprints:
    """Fingerprints of any stretch of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, n), out=self.prefix[1:])
        self.inverse = _power_table(_INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprint of the ``length`` values from every start on (not mixed)."""
        n = max(0, len(self.prefix) - length)
        return (self.prefix[length:] - self.prefix[:n]) * self.inverse[:n]


def byte_fingerprints(data: np.ndarray) -> Fingerprints:
    return Fingerprints(_BYTE_VALUES[data])


@dataclass
class Block:
    """Some texts laid end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: their text's number, byte range, and where each text's words begin."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def index_in_text(self) -> np.ndarray:
        return np.arange(len(self.text)) - self.bounds[self.text]


def blocks(column: pa.ChunkedArray | pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string (or binary) column into blocks of about ``limit`` bytes; NULL is an empty text."""
    for piece in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        piece = piece.cast(pa.large_binary() if pa.types.is_binary(piece.type) else pa.large_string())
        if piece.null_count:
            piece = pc.fill_null(piece, b"" if pa.types.is_large_binary(piece.type) else "")
        if not len(piece):
            continue
        _, offsets, data = piece.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[piece.offset : piece.offset + len(piece) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(piece):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def numbered_blocks(column: pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Like ``blocks``, with ``first`` counted over the whole column."""
    done = 0
    for b in blocks(column, limit):
        b.first, done = done, done + b.size
        yield b


def words(block: Block, parted: np.ndarray | None = None) -> Words:
    """Words of a block; ``parted`` marks bytes at which a word ends and another begins."""
    inside = ~SPACE[block.data]
    n = len(inside)
    edges = np.zeros(n + 1, dtype=bool)
    edges[block.offsets] = True
    if parted is not None:
        edges[:-1] |= parted
    start = np.flatnonzero(inside & (edges[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (edges[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    bounds = np.searchsorted(start, block.offsets)
    text = np.repeat(np.arange(block.size), np.diff(bounds))
    return Words(text, start, end, bounds)


def word_hashes(block: Block, found: Words, lower: bool = False) -> np.ndarray:
    data = LOWER[block.data] if lower else block.data
    return byte_fingerprints(data).of(found.start, found.end)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the given stretches."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


#: For comparing what is said: lower case, with everything in ASCII but letters and digits as a space.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain(block: Block) -> Block:
    """The block with case and punctuation taken out; texts keep their places."""
    return Block(block.first, PLAIN[block.data], block.offsets)
