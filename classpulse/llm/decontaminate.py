"""Find passages of benchmark items in documents by SimHash.

Windows as long as an item get a 256-bit SimHash of their word shingles, each
counted as often as it occurs. Fingerprints are cut into more blocks than bits
may differ, so one within the radius shares a whole block with the item's, and
only such windows are compared with the item shingle by shingle. A window
without any shingle of the item cannot be similar and gets no fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm import keyexchange as kx
from classpulse.llm import textblocks as tb

#: Words of a shingle.
SHINGLE = 5
BITS = 256
#: Bits in which the fingerprints of similar windows may differ: five standard deviations over the mean at 0.8.
RADIUS = 68
#: Benchmark items that tasks hold at once; more are searched for in further passes.
ITEMS_AT_ONCE = 20_000
LEAKS = "doc_id long, item_id long, start_word long, n_words long, similarity double"


def _lower_blocks(texts: pa.ChunkedArray | pa.Array) -> Iterator[tb.Block]:
    """Blocks of the texts in lower case, accented and other letters included."""
    return tb.numbered_blocks(pa.chunked_array([pc.utf8_lower(t) for t in getattr(texts, "chunks", [texts])], texts.type))


def _shingles(block: tb.Block) -> tuple[tb.Words, np.ndarray]:
    """Words without case and punctuation, and the fingerprint of the shingle from each on."""
    block = tb.plain(block)
    found = tb.words(block)
    return found, tb.mix(tb.Fingerprints(tb.word_hashes(block, found)).windows(SHINGLE))


def simhash(shingles: np.ndarray) -> np.ndarray:
    """256 bits: in each, what most shingles say; repeated ones count repeatedly."""
    words = np.stack([tb.mix(shingles + np.uint64(i)) for i in range(1, BITS // 64 + 1)], axis=1)
    bits = np.unpackbits(words.view(np.uint8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles."""
    keys, owner = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = np.bincount(owner[: len(a)], minlength=len(keys)), np.bincount(owner[len(a) :], minlength=len(keys))
    return np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum())


@dataclass
class HammingIndex:
    """Fingerprints by each of their blocks; finds all within ``RADIUS`` bits."""

    prints: np.ndarray

    def __post_init__(self) -> None:
        self.cuts = np.linspace(0, BITS, RADIUS + 2).astype(int)
        self.blocks = self._cut(self.prints)

    def _cut(self, prints: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(prints, axis=-1).astype(np.int32)
        weights = 1 << (np.arange(BITS) - np.repeat(self.cuts[:-1], np.diff(self.cuts)))
        return np.add.reduceat(bits * weights, self.cuts[:-1], axis=-1)

    def near(self, fingerprint: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Which of the given entries lie within the radius."""
        shared = among[(self.blocks[among] == self._cut(fingerprint)).any(axis=1)]
        apart = np.unpackbits(self.prints[shared] ^ fingerprint, axis=1).sum(axis=1)
        return shared[apart <= RADIUS]


class _Items:
    """Benchmark items, and where each of their shingles stands."""

    def __init__(self, table: pa.Table):
        ids, self.shingles, self.words = [], [], []
        for b in _lower_blocks(table["text"]):
            found, every = _shingles(b)
            for i, (a, z) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
                if z - a >= SHINGLE:
                    ids.append(table["item_id"][b.first + i].as_py())
                    self.shingles.append(every[a : z - SHINGLE + 1])
                    self.words.append(z - a)
        self.ids = ids
        prints = [simhash(s) for s in self.shingles]
        self.index = HammingIndex(np.array(prints, dtype=np.uint8).reshape(-1, BITS // 8))
        every = np.concatenate([np.zeros(0, np.uint64), *self.shingles])
        owner = np.repeat(np.arange(len(ids)), [len(s) for s in self.shingles])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(s)) for s in self.shingles)])
        order = np.argsort(every, kind="stable")
        self.keys, self.owner, self.place = every[order], owner[order], place[order]

    def leaks(self, block: tb.Block, threshold: float) -> list[tuple]:
        """(text number, item id, first word, words, similarity): the most similar window of each text and item."""
        found, every = _shingles(block)
        at = np.flatnonzero(kx.among(every, self.keys))
        at = at[found.text[at] == found.text[at + SHINGLE - 1]]
        low, high = np.searchsorted(self.keys, every[at]), np.searchsorted(self.keys, every[at], side="right")
        entry = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
        at = np.repeat(at, high - low)
        item, text = self.owner[entry], found.text[at]
        # The window in which the shingle stands where it stands in the item, moved into the text.
        words = np.array(self.words, dtype=np.int64)[item]
        start = np.minimum(at - self.place[entry], found.bounds[text + 1] - words)
        start = np.maximum(start, found.bounds[text])
        best: dict[tuple[int, int], tuple] = {}
        for t, i, s in np.unique(np.stack((text, item, start), axis=1), axis=0).tolist():
            end = min(s + self.words[i], int(found.bounds[t + 1]))
            window = every[s : end - SHINGLE + 1]
            if len(self.index.near(simhash(window), np.array([i]))):
                similarity = weighted_similarity(window, self.shingles[i])
                if similarity >= threshold and similarity > best.get((t, i), (0, 0, 0))[2]:
                    best[t, i] = (s - int(found.bounds[t]), end - s, similarity)
        return [(t, self.ids[i], *x) for (t, i), x in best.items()]


def _item_groups(benchmark: DataFrame) -> Iterator[_Items]:
    """The benchmark in groups of bounded size."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    groups = math.ceil(items.count() / ITEMS_AT_ONCE)
    for g in range(groups):
        yield _Items(items.where(F.expr(f"pmod(xxhash64(text), {groups})") == g).toArrow())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8
) -> DataFrame:
    """Documents that hold a passage of a benchmark item (item_id, text).

    Returns a row per document and item: ``doc_id``, ``item_id``, ``start_word``
    and ``n_words`` of the most similar window, and its ``similarity``, the
    weighted Jaccard similarity of five-word shingles, at least ``threshold``.
    Case and punctuation do not count. Items under five words are too short to
    tell a leak from chance and are not searched for; NULL and empty texts hold
    none; rows that repeat an id are reported each. Empty tables give an empty result.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    result = docs.sparkSession.createDataFrame([], LEAKS)
    for items in _item_groups(benchmark):

        def search(batches, items=items):
            for batch in batches:
                for b in _lower_blocks(batch["text"]):
                    rows = items.leaks(b, threshold)
                    text, item, start, words, similarity = zip(*rows) if rows else [()] * 5
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(pa.array([b.first + t for t in text], pa.int64())),
                            "item_id": pa.array(item, pa.int64()),
                            "start_word": pa.array(start, pa.int64()),
                            "n_words": pa.array(words, pa.int64()),
                            "similarity": pa.array(similarity, pa.float64()),
                        }
                    )

        result = result.unionByName(texts.mapInArrow(search, LEAKS))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents in which ``find_leaks`` finds nothing, with all their columns."""
    for items in _item_groups(benchmark):

        def keep(batches, items=items):
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                for b in _lower_blocks(batch[text_column]):
                    clean[[b.first + t for t, *_ in items.leaks(b, threshold)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
