"""Remove byte strings that stand in more than one place of a corpus, with suffix arrays.

Of every text, only the suffixes that start at a minimum of a rolling
fingerprint are indexed (about one in 130), which the same bytes choose alike
wherever they stand. Suffixes are dealt by the fingerprint of their leading
bytes; each task adds its batches to a logarithmic family of sorted arrays (see
``suffix_levels``), whose merge scans find the suffixes that match elsewhere.
Where all copies of a suffix stand in equal stretches, all strings that start
there repeat. Where copies differ, near the ends of a shared passage, the
strings themselves are compared by their fingerprints.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classpulse.llm import keyexchange as kx
from classpulse.llm import textblocks as tb
from classpulse.llm.suffix_levels import ALONE, FORKED, SuffixLevels

#: Bytes whose fingerprint decides which suffixes are indexed.
GRAM = 16
SUFFIXES = "chunk long, bucket long, heads binary, stretches binary"
STATES = "chunk long, heads binary, states binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def indexed_suffixes(block: tb.Block, length: int) -> tuple:
    """Indexed suffixes of a block.

    Each string of ``length`` bytes within a text belongs to the suffix that
    starts at the smallest fingerprint near its front. Returns the block's
    fingerprints and, per suffix, the first and last such string's start, the
    fingerprint of its leading bytes and that of its whole stretch.
    """
    reach = length * 5 // 8  # string starts that share one choice
    prints = tb.byte_fingerprints(block.data)
    n = len(block.data) - length + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return prints, none, none, none.astype(np.uint64), none.astype(np.uint64)
    places = np.uint64((1 << len(block.data).bit_length()) - 1)
    smallest = tb.mix(prints.windows(GRAM)) & ~places
    smallest |= np.arange(len(smallest), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    chosen = (smallest[:n] & places).astype(np.int64)
    inside = np.zeros(n + 1, dtype=bool)  # starts whose string stays within its text
    for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        if b - a >= length:
            inside[a : b - length + 1] = True
    text_start = np.zeros(n + 1, dtype=bool)
    text_start[block.offsets[block.offsets < n]] = True
    new = inside[:n].copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[: n - 1] | text_start[1:n]
    first = np.flatnonzero(new)
    last = np.flatnonzero(inside[:n] & (np.append(new[1:], True) | ~inside[1:])) if len(first) else first
    at = chosen[first]
    heads = prints.of(at, at + length - reach + 1)
    stretches = prints.of(first, last + length) ^ (last - first).astype(np.uint64)
    return prints, first, last, heads, stretches


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All places of the given ranges, ends included."""
    sizes = last - first + 1
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes - first, sizes)


def _scan(table: pa.Table) -> pa.Table:
    """Add each chunk's suffixes to the index as a batch, then tell every chunk what became of them."""
    index = SuffixLevels()
    batches = [
        (chunk, np.frombuffer(h.as_buffer(), np.uint64), np.frombuffer(s.as_buffer(), np.uint64))
        for chunk, h, s in zip(table["chunk"].to_pylist(), table["heads"], table["stretches"])
    ]
    for _, heads, stretches in batches:
        index.add(heads, stretches)
    chunks, found, states = [], [], []
    for chunk, heads, _ in batches:
        heads = np.unique(heads)
        state = index.states(heads)
        if (state != ALONE).any():
            chunks.append(chunk)
            found.append(heads[state != ALONE].tobytes())
            states.append(state[state != ALONE].tobytes())
    return pa.table(
        {
            "chunk": pa.array(chunks, pa.int64()),
            "heads": pa.array(found, pa.binary()),
            "states": pa.array(states, pa.binary()),
        }
    )


def _state_of(heads: np.ndarray, answers: pa.Table) -> np.ndarray:
    known, states = kx.joined(answers["heads"]), kx.joined(answers["states"], np.uint8)
    if not len(known):
        return np.zeros(len(heads), dtype=np.uint8)
    order = np.argsort(known)
    known, states = known[order], states[order]
    at = np.searchsorted(known, heads)
    at[at == len(known)] = 0
    return np.where(known[at] == heads, states[at], ALONE)


def deduplicate_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400, with_text: bool = False
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the bytes left;
    ``with_text`` adds those bytes as ``kept``. Strings are judged on the input,
    never cross documents, may overlap, and every copy goes, the first included.
    A NULL text is empty; a NULL id is kept; rows that repeat whole count as
    copies of each other; an empty table gives an empty result.
    """
    if length < 4 * GRAM:
        raise ValueError(f"length must be at least {4 * GRAM} bytes")
    chunks = kx.chunk_count(docs, text_column)
    texts = kx.in_chunks(docs, id_column, text_column, chunks)

    def ask_suffixes(table: pa.Table) -> pa.Table:
        found = [indexed_suffixes(b, length)[3:] for b in tb.blocks(table["text"])]
        heads = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
        stretches = np.concatenate([np.zeros(0, np.uint64), *(s for _, s in found)])
        order = np.argsort(heads)
        heads, stretches = heads[order], stretches[order]
        cut = kx.bucket_slices(heads, chunks)
        return pa.table(
            {
                "chunk": pa.array([table["chunk"][0].as_py()] * len(cut), pa.int64()),
                "bucket": pa.array([b for b, _ in cut], pa.int64()),
                "heads": pa.array([heads[s].tobytes() for _, s in cut], pa.binary()),
                "stretches": pa.array([stretches[s].tobytes() for _, s in cut], pa.binary()),
            }
        )

    def ask_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys = [np.zeros(0, np.uint64)]
        for b in tb.blocks(table["text"]) if len(answers) else ():
            prints, first, last, heads, _ = indexed_suffixes(b, length)
            forked = _state_of(heads, answers) == FORKED
            at = _spread(first[forked], last[forked])
            keys.append(prints.of(at, at + length))
        return kx.key_rows(table["chunk"][0].as_py() if len(table) else 0, np.concatenate(keys), chunks)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        strings = np.sort(kx.joined(answers["keys"]))
        suffixes = answers.filter(answers["heads"].is_valid())
        columns = {"n_bytes": [], "n_removed": [], "n_spans": []}
        digests, kept = [], []
        for b in tb.blocks(table["text"]):
            gone = np.zeros(len(b.data), dtype=bool)
            if len(suffixes):
                prints, first, last, heads, _ = indexed_suffixes(b, length)
                state = _state_of(heads, suffixes)
                at = _spread(first[state == FORKED], last[state == FORKED])
                at = at[kx.among(prints.of(at, at + length), strings)]
                whole = (state != ALONE) & (state != FORKED)
                starts = np.concatenate((at, first[whole]))
                lengths = np.concatenate((np.full(len(at), length), last[whole] - first[whole] + length))
                gone = tb.covered(starts, lengths, len(b.data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = b.offsets[:-1][np.diff(b.offsets) > 0]
            begins[edges] = gone[edges]
            for name, counted in (("n_removed", gone), ("n_spans", begins)):
                columns[name].append(np.diff(np.concatenate(([0], np.cumsum(counted)))[b.offsets]))
            columns["n_bytes"].append(np.diff(b.offsets))
            ends = b.offsets - np.concatenate(([0], np.cumsum(gone)))[b.offsets]
            left = b.data[~gone].tobytes()
            for a, z in zip(ends[:-1].tolist(), ends[1:].tolist()):
                digests.append(hashlib.sha256(left[a:z]).hexdigest())
                if with_text:
                    kept.append(left[a:z])
        columns = {k: pa.array(np.concatenate([np.zeros(0, np.int64), *v])) for k, v in columns.items()}
        columns = {"doc_id": table["id"]} | columns | {"kept_sha256": pa.array(digests, pa.string())}
        return pa.table(columns | ({"kept": pa.array(kept, pa.binary())} if with_text else {}))

    states = texts.groupBy("chunk").applyInArrow(ask_suffixes, SUFFIXES).groupBy("bucket").applyInArrow(_scan, STATES)
    strings = kx.repeated_keys(kx.with_answers(texts, states, ask_strings, kx.KEYS))
    answers = states.unionByName(strings, allowMissingColumns=True)
    return kx.with_answers(texts, answers, remove, RESULT + (", kept binary" if with_text else ""))
