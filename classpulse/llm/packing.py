"""Pack tokenised documents into sequences of bounded length.

Pieces start in the fullest sequence that has room (best fit, longest first).
A local search then empties the emptiest sequences: it moves a piece to another
sequence, exchanges one piece for a shorter one, or two for one, whenever that
fills the other sequence further, so that the sum of squared fills grows.
"""

from __future__ import annotations

import math
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm import textblocks as tb
from classpulse.llm.keyexchange import among

#: Pieces packed together in one task; each task leaves less than one sequence unfilled beyond what its pieces allow.
PIECES_AT_ONCE = 40_000
#: Tokenised words that a worker remembers, to save time only.
REMEMBERED = 600_000
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() and b != 39 for b in range(256)])
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


class _WordTokens:
    """Token ids of words, for tokenizers that never join text across white space.

    New words are encoded in one call, with a special token of the tokenizer
    between them. If the tokenizer also ignores case and always parts letters
    from punctuation, words are parted there first, as far fewer differ then.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder()
        self.separator = max(i for i, t in special.items() if t.special and not t.normalized)
        self.special = [t.content.encode() for t in special.values()]
        whole, parts = ("Xy,zé.", "(aB"), (("xy", ",", "zé", "."), ("(", "ab"))
        self.parts_letters = [self._ids(w) for w in whole] == [[i for p in ps for i in self._ids(p)] for ps in parts]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted; ids of word i: self.ids[self.at[i] :][: self.size[i]]
        self.at = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of each."""
        apart = self.tokenizer.id_to_token(self.separator)
        plain = [w if apart not in w else "" for w in words]
        ids = np.array(self.tokenizer.encode_batch_fast([apart.join(plain) + apart], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self.separator) - np.arange(len(words))
        ids, size = ids[ids != self.separator], np.diff(ends, prepend=0)
        for i in (i for i, w in enumerate(words) if apart in w):  # words that hold the separator itself
            own = self._ids(words[i])
            ids = np.insert(ids, int(size[:i].sum()), np.array(own, np.uint32))
            size[i] = len(own)
        return ids, size

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, size = self._encode(words) if words else (self.ids[:0], self.size[:0])
        where = np.searchsorted(self.keys, keys)
        self.at = np.insert(self.at, where, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, where, size)
        self.keys = np.insert(self.keys, where, keys)
        self.ids = np.concatenate((self.ids, ids))

    def of(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray, tb.Words]:
        """All ids of a block, the number of ids of each word, and the words."""
        data = block.data.tobytes()
        if self.parts_letters and not any(t in data for t in self.special):
            block = tb.Block(block.first, tb.LOWER[block.data], block.offsets)
            data = block.data.tobytes()
            found = tb.words(block, parted=_letter_edges(block.data))
        else:
            found = tb.words(block)
        keys, first, which = np.unique(tb.word_hashes(block, found), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = ~among(keys, self.keys)
        spans = zip(found.start[first[new]].tolist(), found.end[first[new]].tolist())
        self._learn(keys[new], [data[a:z].decode() for a, z in spans])
        place = np.searchsorted(self.keys, keys)
        at, counts = self.at[place][which], self.size[place][which]
        shift = np.repeat(at - (np.cumsum(counts) - counts), counts)
        return self.ids[np.arange(len(shift)) + shift], counts, found


def _letter_edges(data: np.ndarray) -> np.ndarray:
    """Where a letter (ASCII or Latin-1) meets ASCII punctuation other than an apostrophe."""
    letter = _LETTER[data]
    two = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    letter[two] = letter[two + 1] = True
    mark = _MARK[data]
    edge = np.zeros(len(data), dtype=bool)
    edge[1:] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    return edge


@cache
def _tokens(path: str) -> _WordTokens:
    return _WordTokens(path)


def cut_pieces(block: tb.Block, tokens: _WordTokens, length: int, end_id: int) -> list[tuple[int, int, int, int, int]]:
    """(text number, piece, start, length, crc32 of the ids) of each text, which ends in ``end_id``."""
    ids, counts, found = tokens.of(block)
    bounds = np.concatenate(([0], np.cumsum(counts)))[found.bounds].tolist()
    end = np.array([end_id], dtype=np.uint32)
    rows = []
    for i, (a, z) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = np.concatenate((ids[a:z], end))
        for piece, at in enumerate(range(0, len(own), length)):
            part = own[at : at + length]
            rows.append((i, piece, at, len(part), zlib.crc32(part.tobytes())))
    return rows


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers: the longest piece first, each into the fullest sequence with room."""
    sequences: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: there is a sequence with room for exactly r more
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            s = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, s = capacity, len(sequences)
            sequences.append([])
        sequences[s].append(i)
        by_room[room - n].append(s)
        rooms |= 1 << (room - n)
    return sequences


def local_search(sequences: list[list[int]], lengths: list[int], capacity: int, patience: int = 200) -> list[list[int]]:
    """Empty the emptiest sequences into the others while that succeeds; ``patience`` bounds the steps for each."""
    size = np.array(lengths, dtype=np.int64)
    while len(sequences) > 1:
        room = np.array([capacity - size[s].sum() for s in sequences])
        source = int(room.argmax())
        if room.sum() < capacity:  # the others cannot take it all
            break
        trial, left = [list(s) for s in sequences], room.copy()
        left[source] = 0  # never a target
        owner = np.concatenate([np.full(len(s), i) for i, s in enumerate(trial)])
        member = np.concatenate([np.array(s, dtype=np.int64) for s in trial])
        movable = owner != source
        for _ in range(patience):
            own = sorted(trial[source], key=lambda i: -lengths[i])
            if not own or not _step(trial, source, own, left, owner, member, movable, size):
                break
        if trial[source]:
            break
        trial.pop(source)
        sequences = trial
    return sequences


def _step(trial, source, own, left, owner, member, movable, size) -> bool:
    """Do the first move or exchange that helps; false if there is none."""
    for i in own:
        fits = np.flatnonzero(left >= size[i])
        fits = fits[fits != source]
        if len(fits):
            target = int(fits[left[fits].argmin()])
            trial[source].remove(i)
            trial[target].append(i)
            left[target] -= size[i]
            return True
    pairs = [(a, b) for k, a in enumerate(own[:8]) for b in own[k + 1 : 8]]
    for given in [(i,) for i in own] + pairs:
        total = size[list(given)].sum()
        gain = total - size[member]  # how much fuller the other sequence gets
        good = np.flatnonzero(movable & (gain > 0) & (gain <= left[owner]))
        if len(good):
            at = int(good[gain[good].argmax()])
            taken, target = int(member[at]), int(owner[at])
            trial[target].remove(taken)
            trial[source].append(taken)
            for i in given:
                trial[source].remove(i)
                trial[target].append(i)
            left[target] -= gain[at]
            member[at] = given[0]
            return True
    return False


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``length`` tokens.

    Each document's ids end in ``end_id``. Only documents over ``length`` are
    cut, into pieces of that length; the last may be shorter. Returns a row per
    piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` in that sequence, which has no gaps. The
    tokenizer must treat words apart from white space on their own. A NULL text
    is empty and has ``end_id`` alone; a NULL id is kept; an empty table gives
    an empty result.
    """

    def cut(batches):
        tokens = _tokens(tokenizer_path)
        for batch in batches:
            for b in tb.numbered_blocks(pa.chunked_array([batch["text"]])):
                text, *rest = zip(*cut_pieces(b, tokens, length, end_id))
                ids = batch["doc_id"].take(pa.array([b.first + t for t in text]))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([ids, *(pa.array(c, k) for c, k in zip(rest, kinds))], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    def place(table: pa.Table) -> pa.Table:
        group = table["part"][0].as_py()
        lengths = table["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for s, members in enumerate(local_search(best_fit(lengths, length), lengths, length)):
            at = 0
            for i in members:
                sequence[i], offset[i] = (group << 32) + s, at
                at += lengths[i]
        table = table.drop_columns(["part"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    texts = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    pieces = texts.mapInArrow(cut, PIECES)
    parts = max(1, math.ceil(docs.count() / PIECES_AT_ONCE))
    # Dealt by what differs between copies too, so that no part gets more than its share.
    part = F.expr(f"pmod(xxhash64(doc_id, piece, ids_crc32), {parts})")
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(place, PLACED)
