"""A logarithmic family of sorted suffix arrays.

Each batch of suffixes arrives as a sorted array. It is merge-scanned against
every level for suffixes that share their leading bytes; what is new becomes a
level of its own, and levels of similar size merge, so n suffixes stand in at
most about log2(n) levels and each is moved at most that often.
"""

from __future__ import annotations

import numpy as np

ALONE, COPIED, FORKED = 0, 1, 2


class SuffixLevels:
    """Suffixes by the fingerprint of their leading bytes, with the state of each.

    ``ALONE``: seen once. ``COPIED``: seen again, always within the same
    stretch. ``FORKED``: seen within different stretches.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, heads: np.ndarray, stretches: np.ndarray) -> None:
        """Add a batch: fingerprints of leading bytes and of the stretch each suffix stands in."""
        heads, stretches, states = _combined(heads, stretches, np.zeros(len(heads), dtype=np.uint8))
        for known, known_stretches, known_states in self.levels:
            at = np.searchsorted(known, heads)
            at[at == len(known)] = 0
            found = known[at] == heads if len(known) else np.zeros(len(heads), dtype=bool)
            hit = at[found]
            same = (known_stretches[hit] == stretches[found]) & (states[found] < FORKED)
            known_states[hit] = np.maximum(known_states[hit], np.where(same, COPIED, FORKED))
            heads, stretches, states = heads[~found], stretches[~found], states[~found]
        if len(heads):
            self.levels.append((heads, stretches, states))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            last, before = self.levels.pop(), self.levels.pop()
            merged = [np.concatenate(pair) for pair in zip(before, last)]
            order = np.argsort(merged[0], kind="stable")
            self.levels.append(tuple(x[order] for x in merged))

    def states(self, heads: np.ndarray) -> np.ndarray:
        """State of each suffix, by its leading bytes."""
        result = np.zeros(len(heads), dtype=np.uint8)
        for known, _, known_states in self.levels:
            at = np.searchsorted(known, heads)
            at[at == len(known)] = 0
            result = np.maximum(result, np.where(known[at] == heads, known_states[at], ALONE))
        return result


def _combined(heads: np.ndarray, stretches: np.ndarray, states: np.ndarray) -> tuple:
    """One entry per head, sorted; its state tells whether it occurred again and how."""
    order = np.lexsort((stretches, heads))
    heads, stretches = heads[order], stretches[order]
    first = np.ones(len(heads), dtype=bool)
    first[1:] = heads[1:] != heads[:-1]
    begin = np.flatnonzero(first)
    end = np.append(begin[1:], len(heads))
    if len(begin):
        states = np.where(end - begin == 1, ALONE, np.where(stretches[begin] == stretches[end - 1], COPIED, FORKED))
    return heads[begin], stretches[begin], states.astype(np.uint8)[: len(begin)]
