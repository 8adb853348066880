"""Remove passages of words that stand in more than one place of a corpus.

Anchors at the places of a difference cover: counted from the start of its
document, a word is an anchor when its index modulo 21 is in the cover. For any
two copies of a passage there is a shift below 21 at which both have an anchor,
so only a fifth of all places need a fingerprint and no shared passage is
missed. Windows that hold a repeated anchor are then extended to their full
length and compared whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classpulse.llm import keyexchange as kx
from classpulse.llm import textblocks as tb

PERIOD = 21
#: Every difference modulo 21 is a difference of two of these.
COVER = (0, 1, 4, 14, 16)

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _windows(block: tb.Block, found: tb.Words, length: int) -> tuple[tb.Fingerprints, np.ndarray]:
    """Fingerprints over words, and the starts of all windows of ``length`` words within one text."""
    prints = tb.Fingerprints(tb.word_hashes(block, found))
    n = len(found.text) - length + 1
    starts = np.flatnonzero(found.text[length - 1 :] == found.text[:n]) if n > 0 else np.zeros(0, dtype=np.int64)
    return prints, starts


def _anchors(block: tb.Block, window: int) -> tuple:
    found = tb.words(block)
    length = window - PERIOD + 1
    prints, starts = _windows(block, found, length)
    starts = starts[np.isin(found.index_in_text()[starts] % PERIOD, COVER)]
    return found, prints, starts, prints.of(starts, starts + length)


def deduplicate_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35, with_text: bool = False
) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start elsewhere.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256`` of the words left, joined by single spaces; ``with_text``
    adds those words as ``text``. Windows are judged on the input, never cross
    documents, and every copy goes, the first included. A NULL or empty text has
    no words; a NULL id is kept; rows that repeat whole count as copies of each
    other; an empty table gives an empty result. ``window`` must exceed the
    anchors' period of 21.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    chunks = kx.chunk_count(docs, text_column)
    texts = kx.in_chunks(docs, id_column, text_column, chunks)

    def ask_anchors(table: pa.Table) -> pa.Table:
        keys = [_anchors(b, window)[3] for b in tb.blocks(table["text"])]
        return kx.key_rows(table["chunk"][0].as_py(), np.concatenate([np.zeros(0, np.uint64), *keys]), chunks)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = np.sort(kx.joined(answers["keys"]))
        keys = [np.zeros(0, np.uint64)]
        for b in tb.blocks(table["text"]) if len(shared) else ():
            found, prints, starts, hashes = _anchors(b, window)
            hit = np.zeros(len(found.text) + 1, dtype=np.int64)
            hit[starts[kx.among(hashes, shared)] + 1] = 1
            hit = np.cumsum(hit)
            n = len(found.text) - window + 1
            if n > 0:
                at = np.flatnonzero((found.text[window - 1 :] == found.text[:n]) & (hit[PERIOD : PERIOD + n] > hit[:n]))
                keys.append(prints.of(at, at + window))
        chunk = table["chunk"][0].as_py() if len(table) else 0
        return kx.key_rows(chunk, np.concatenate(keys), chunks)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = np.sort(kx.joined(answers["keys"]))
        n_words, n_removed, digests, kept_texts = [], [], [], []
        for b in tb.blocks(table["text"]):
            found = tb.words(b)
            gone = np.zeros(len(found.text), dtype=bool)
            if len(shared):
                prints, starts = _windows(b, found, window)
                starts = starts[kx.among(prints.of(starts, starts + window), shared)]
                gone = tb.covered(starts, window, len(found.text))
            n_words.append(np.diff(found.bounds))
            removed_before = np.concatenate(([0], np.cumsum(gone)))
            n_removed.append(np.diff(removed_before[found.bounds]))
            for text in _kept(b, found, ~gone):
                digests.append(hashlib.sha256(text).hexdigest())
                if with_text:
                    kept_texts.append(text.decode("utf-8", "replace"))
        columns = {
            "doc_id": table["id"],
            "n_words": pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])),
            "n_removed": pa.array(np.concatenate([np.zeros(0, np.int64), *n_removed])),
            "kept_sha256": pa.array(digests, pa.string()),
        }
        return pa.table(columns | ({"text": pa.array(kept_texts, pa.string())} if with_text else {}))

    anchors = kx.repeated_keys(texts.groupBy("chunk").applyInArrow(ask_anchors, kx.KEYS))
    windows = kx.repeated_keys(kx.with_answers(texts, anchors, ask_windows, kx.KEYS))
    return kx.with_answers(texts, windows, remove, RESULT + (", text string" if with_text else ""))


def _kept(block: tb.Block, found: tb.Words, keep: np.ndarray):
    """The kept words of each text, joined by single spaces."""
    start, end, text = found.start[keep], found.end[keep], found.text[keep]
    change = np.zeros(len(block.data) + 1, dtype=np.int8)
    change[start] += 1
    change[end] -= 1
    take = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = block.data.copy()
    later = np.flatnonzero(text[1:] == text[:-1]) + 1  # words that follow another kept one of their text
    take[start[later] - 1] = True
    data[start[later] - 1] = 32
    ends = np.concatenate(([0], np.cumsum(take)))[block.offsets]
    data = data[take].tobytes()
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield data[a:b]
